"""Generate any number of synthetic orders that are statistically similar to the order file."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import copula
from tallyhouse.operators.inference import drop_id_columns
from tallyhouse.plans.devices.orders import ID_COLUMNS

SYNTHETIC_ROWS = 1_000_000
DEFAULT_SEED = 0


def fit_orders_model(orders: DataFrame) -> copula.Copula:
    """Fit a copula to the parsed orders, excluding id columns because they carry no signal."""
    return copula.fit(orders.drop(*ID_COLUMNS))


def fit_table_model(
    raw_df: DataFrame, roles: Mapping[str, str] | None = None
) -> copula.Copula:
    """Fit a copula to a table with no declared schema, inferring column roles not in `roles`."""
    return copula.fit(drop_id_columns(raw_df, roles))


def generate_synthetic_rows(
    spark: SparkSession,
    model: copula.Copula,
    count: int = SYNTHETIC_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample rows with the model's types, numbered by `synthetic_id`. Needs no source table."""
    return copula.sample(spark, model, count, seed, key="synthetic_id")
