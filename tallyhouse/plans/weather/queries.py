"""Weather queries over a directory of Parquet tables. Output files go to the scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.weather import files, temperatures
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.csv import read_csv
from tallyhouse.sources.parquet import ParquetStore


def city_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each city's mean temperature, its district's mean and the difference."""
    report_path = new_scratch_path(spark, "weather-report")
    files.write_report(*_read_inputs(spark, data_dir), report_path)
    return read_csv(spark, report_path, schema=files.REPORT_SCHEMA)


def mapped_readings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every reading with its district and daily temperature, and return the export."""
    export_path = new_scratch_path(spark, "weather-readings")
    files.export_readings(*_read_inputs(spark, data_dir), export_path)
    return read_csv(spark, export_path, schema=files.EXPORT_SCHEMA)


def district_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's temperature as the unweighted mean of its city means."""
    return temperatures.compute_district_means(
        temperatures.compute_city_means(*_read_inputs(spark, data_dir))
    )


def city_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities with readings whose district mapping is missing or ambiguous."""
    return temperatures.find_mapping_issues(*_read_inputs(spark, data_dir))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    store = ParquetStore(spark, data_dir)
    return store.read("city_weather"), temperatures.extract_city_list(
        store.read("lookup_lists")
    )
