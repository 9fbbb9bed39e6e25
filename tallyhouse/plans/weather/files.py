"""CSV parsing and export for the weather jobs."""

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import column, to_struct_type
from tallyhouse.plans.weather import temperatures
from tallyhouse.schemas import CITY_WEATHER, LOOKUP_LISTS
from tallyhouse.sources.csv import apply_schema, with_record_numbers, write_csv

REPORT_SCHEMA = """
    city string, avg_city_temp decimal(5,1), district string, city_temp_deviation decimal(5,1),
    avg_district_temp decimal(5,1)
"""
EXPORT_SCHEMA = "city string, district string, daily_temp decimal(5,1)"


def parse_readings(raw_df: DataFrame) -> DataFrame:
    """Parse readings from a CSV whose first columns are city, date, high and low temperature."""
    leading_cols = raw_df.columns[: len(to_struct_type(CITY_WEATHER))]
    return apply_schema(raw_df.select(*map(column, leading_cols)), CITY_WEATHER)


def parse_city_list(raw_df: DataFrame) -> DataFrame:
    """Parse the city list from the lookup lists or from a CSV of districts and cities.

    The district and city CSV must be passed as read, since `position` comes from its record order.
    """
    if "list_name" in raw_df.columns:
        return temperatures.extract_city_list(apply_schema(raw_df, LOOKUP_LISTS))
    numbered = with_record_numbers(raw_df, "position")
    return apply_schema(numbered, "district string, city string, position bigint")


def write_report(readings: DataFrame, city_list: DataFrame, path: str) -> None:
    """Overwrite `path` with city deviations from the district mean, sorted by district and city."""
    report = temperatures.compute_deviations(
        temperatures.compute_city_means(readings, city_list)
    )
    write_csv(report.orderBy("district", "city"), path)


def export_readings(readings: DataFrame, city_list: DataFrame, path: str) -> None:
    """Overwrite `path` with daily temperatures and their districts, sorted by district and city."""
    write_csv(temperatures.get_sorted_readings(readings, city_list), path)
