"""City and district mean temperatures.

`readings` has the columns `city`, `temp_high` and `temp_low`. `city_list` has `city`, `district`
and each entry's `position`. Means are computed exactly, then rounded half-even to one decimal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.ranking import deduplicate_by_key

_TEMPERATURE_TYPE = "decimal(5,1)"


def extract_city_list(lookup_lists: DataFrame) -> DataFrame:
    """Extract the city entries from the lookup lists."""
    return lookup_lists.filter(F.col("list_name") == "city").select(
        F.col("entry_name").alias("city"),
        "district",
        F.col("entry_id").alias("position"),
    )


def map_cities_to_districts(city_list: DataFrame) -> DataFrame:
    """Deduplicate the city list, keeping each city's first entry with a non-null district."""
    valid_entries = city_list.dropna(subset=["city", "district"])
    return deduplicate_by_key(valid_entries, ["city"], "position").select(
        "city", "district"
    )


def compute_daily_temperatures(readings: DataFrame) -> DataFrame:
    """Compute `daily_temp` as the midpoint of high and low, dropping readings missing either."""
    midpoint = (F.col("temp_high") + F.col("temp_low")) * F.expr("0.5")
    valid_readings = readings.filter(F.isnotnull("temp_high") & F.isnotnull("temp_low"))
    return valid_readings.select("city", _round_to_tenths(midpoint).alias("daily_temp"))


def get_sorted_readings(readings: DataFrame, city_list: DataFrame) -> DataFrame:
    """Return the daily temperatures of mapped cities, sorted by district and city.

    Range partitioning sends equal sort keys to one task. Adding the temperature and source
    partition id to the sort key lets Spark split a heavily skewed city across tasks.
    """
    daily_temps = compute_daily_temperatures(readings).withColumn(
        "origin", F.spark_partition_id()
    )
    return (
        daily_temps.join(map_cities_to_districts(city_list), "city")
        .orderBy("district", "city", "daily_temp", "origin")
        .select("city", "district", "daily_temp")
    )


def compute_city_means(readings: DataFrame, city_list: DataFrame) -> DataFrame:
    """Return each mapped city's district, mean daily temperature and valid reading count."""
    mean = _round_to_tenths(safe_divide(F.sum("daily_temp"), F.count("*")))
    return (
        compute_daily_temperatures(readings)
        .groupBy("city")
        .agg(mean.alias("avg_city_temp"), F.count("*").alias("reading_count"))
        .join(map_cities_to_districts(city_list), "city")
        .select("city", "district", "avg_city_temp", "reading_count")
    )


def compute_district_means(city_means: DataFrame) -> DataFrame:
    """Compute each district's unweighted mean from the output of `compute_city_means`."""
    return city_means.groupBy("district").agg(
        _round_to_tenths(safe_divide(F.sum("avg_city_temp"), F.count("*"))).alias(
            "avg_district_temp"
        ),
        F.count("*").alias("city_count"),
        F.sum("reading_count").alias("reading_count"),
    )


def compute_deviations(city_means: DataFrame) -> DataFrame:
    """Compute each city's deviation from its district mean, given `compute_city_means` output."""
    window = Window.partitionBy("district")
    temp_sum = F.sum("avg_city_temp").over(window)
    city_count = F.count("*").over(window)
    deviation = (F.col("avg_city_temp") - F.col("avg_district_temp")).cast(
        _TEMPERATURE_TYPE
    )
    return city_means.withColumn(
        "avg_district_temp", _round_to_tenths(safe_divide(temp_sum, city_count))
    ).select(
        "city",
        "avg_city_temp",
        "district",
        deviation.alias("city_temp_deviation"),
        "avg_district_temp",
    )


def find_mapping_issues(readings: DataFrame, city_list: DataFrame) -> DataFrame:
    """Find cities that have readings but map to no district or to multiple districts."""
    reading_counts = (
        readings.groupBy("city").agg(F.count("*").alias("reading_count")).dropna()
    )
    mapping_counts = city_list.groupBy("city").agg(
        F.count_distinct("district").alias("district_count")
    )
    district_count = F.coalesce("district_count", F.lit(0))
    problem = F.when(district_count == 0, "unmapped").otherwise("ambiguous")
    return (
        reading_counts.join(mapping_counts, "city", "left")
        .filter(district_count != 1)
        .select(
            "city",
            problem.alias("problem"),
            district_count.alias("district_count"),
            "reading_count",
        )
    )


def _round_to_tenths(temperature: Column) -> Column:
    return F.bround(temperature, 1).cast(_TEMPERATURE_TYPE)
