"""Fit a Gaussian copula to a table and sample any number of statistically similar rows.

Each value is replaced by its normal score, the standard normal quantile of its mid-rank. The model
consists of each column's marginal distribution and the correlations of those scores. New rows are
correlated normal samples, mapped back through the marginals. See Patki, Wedge and Veeramachaneni,
"The Synthetic Data Vault" (2016).
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, field
from functools import cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.columns import column
from tallyhouse.operators.marginals import (
    RARE_TEXTS_SCHEMA,
    TEXT,
    Marginal,
    fit_marginals,
    cast_to_scale,
)

DEFAULT_RESOLUTION = 4096

_SAVED_AS = "copula.json"
_RARE_TEXTS_SAVED_AS = "rare_texts.parquet"
# Bucket width for the range join on rank. It also caps the number of rare text values per bucket.
_RANKS_PER_BUCKET = 64
_CHUNK_ROWS = 10_000
_TASK_ROWS = 5_000_000
_NORMAL = NormalDist()
_MOMENTS = ("rows", "sum", "sum_of_squares", "sum_of_products")
# Floating-point sums vary slightly with row order, so round to keep the model deterministic.
_CORRELATION_DIGITS = 6
_EPSILON = 1e-9


@dataclass(frozen=True)
class Copula:
    """A fitted Gaussian copula. Entry `[i][j]` of each matrix refers to marginals `i` and `j`.

    `pair_counts` counts the rows where both columns are non-null. `correlations` is computed over
    those rows, and is 0 where undefined. `rare_texts` holds the text values that fall between the
    marginals' knots; it is the only part that grows with the source.
    """

    marginals: list[Marginal]
    pair_counts: list[list[int]]
    correlations: list[list[float]]
    rare_texts: DataFrame = field(compare=False, repr=False)

    def pairs(self, spark: SparkSession) -> DataFrame:
        """Return the count and correlation of each column pair, with `column_a` < `column_b`."""
        names = [marginal.name for marginal in self.marginals]
        pairs = [
            (i, j) for i, a in enumerate(names) for j, b in enumerate(names) if a < b
        ]
        columns = {
            "column_a": pa.array([names[i] for i, _ in pairs], pa.string()),
            "column_b": pa.array([names[j] for _, j in pairs], pa.string()),
            "pair_count": pa.array(
                [self.pair_counts[i][j] for i, j in pairs], pa.int64()
            ),
            "correlation": pa.array(
                [self.correlations[i][j] for i, j in pairs], pa.float64()
            ),
        }
        return spark.createDataFrame(pa.table(columns))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model under `path` as JSON and Parquet, overwriting any existing model."""
        payload = [
            list(map(asdict, self.marginals)),
            self.pair_counts,
            self.correlations,
        ]
        json_df = spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(payload)).alias("json")
        )
        self.rare_texts.write.parquet(
            f"{path}/{_RARE_TEXTS_SAVED_AS}", mode="overwrite"
        )
        json_df.write.mode("overwrite").text(f"{path}/{_SAVED_AS}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Copula":
        """Load the model saved under `path`."""
        marginals, *matrices = json.loads(
            spark.read.text(f"{path}/{_SAVED_AS}").first().value
        )
        rare_texts_df = spark.read.schema(RARE_TEXTS_SCHEMA).parquet(
            f"{path}/{_RARE_TEXTS_SAVED_AS}"
        )
        return cls(
            [Marginal(**params) for params in marginals], *matrices, rare_texts_df
        )


def fit(df: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> Copula:
    """Fit a copula to all columns in two scans: one for the marginals, one for the normal scores."""
    marginals, rare_texts_df = fit_marginals(df, resolution)
    counts, sums, sum_squares, sum_products = _compute_score_moments(df, marginals)
    scaled_variance = counts * sum_squares - sums**2
    has_variance = scaled_variance > _EPSILON * counts**2
    correlations = np.divide(
        counts * sum_products - sums * sums.T,
        np.sqrt(np.abs(scaled_variance * scaled_variance.T)),
        out=np.zeros_like(counts),
        where=has_variance & has_variance.T,
    )
    rounded = correlations.round(_CORRELATION_DIGITS)
    return Copula(
        marginals, counts.astype(int).tolist(), rounded.tolist(), rare_texts_df
    )


def sample(
    spark: SparkSession, model: Copula, num_rows: int, seed: int, key: str
) -> DataFrame:
    """Sample `num_rows` rows, numbered from 1 in the column `key`.

    Rows are sampled in chunks, each with an RNG seeded by `seed` and its first row number, so the
    output is deterministic across partitionings and task retries. A sample between two knots is
    interpolated for numbers and dates, and looked up in `rare_texts` otherwise. That join is the
    only shuffle, and only columns with rare text values need it.
    """
    marginals = model.marginals
    cholesky = _cholesky_factor(model)
    inverse_transforms = [_make_inverse_transform(marginal) for marginal in marginals]
    null_fractions = np.array([[marginal.null_share] for marginal in marginals])
    rank_cols = {
        index: f"_rank_{index}"
        for index, m in enumerate(marginals)
        if m.has_rare_texts()
    }
    fields = [
        (m.name, pa.string() if m.scale == TEXT else pa.float64()) for m in marginals
    ]
    schema = pa.schema(
        [
            (key, pa.int64()),
            *fields,
            *((name, pa.int64()) for name in rank_cols.values()),
        ]
    )

    def sample_chunk(start_id: int) -> pa.RecordBatch:
        row_ids = np.arange(start_id, min(start_id + _CHUNK_ROWS, num_rows + 1))
        rng = np.random.default_rng([seed % 2**64, start_id])
        scores = cholesky @ rng.standard_normal((len(cholesky), len(row_ids)))
        null_mask = rng.random(scores.shape) < null_fractions
        values, ranks = zip(
            *(fn(*args) for fn, *args in zip(inverse_transforms, scores, null_mask))
        )
        return pa.record_batch(
            [row_ids, *values, *(ranks[index] for index in rank_cols)], schema
        )

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(sample_chunk, batch["id"].to_pylist())

    num_partitions = max(spark.sparkContext.defaultParallelism, num_rows // _TASK_ROWS)
    chunks_df = spark.range(1, num_rows + 1, _CHUNK_ROWS, num_partitions)
    df = chunks_df.mapInArrow(sample_partition, from_arrow_schema(schema))
    for index, rank_col in rank_cols.items():
        lookup_df = model.rare_texts.where(F.col("index") == index)
        df = _fill_rare_texts(df, marginals[index].name, rank_col, key, lookup_df)
    return df.withColumns(
        {marginal.name: marginal.in_own_type() for marginal in marginals}
    )


def _make_inverse_transform(
    marginal: Marginal,
) -> Callable[[np.ndarray, np.ndarray], tuple[pa.Array, np.ndarray]]:
    """Build a function mapping normal scores and a null mask to values and rare text ranks (or -1)."""
    is_text = marginal.scale == TEXT
    edges = _normal_bin_edges(marginal)
    masses = marginal.masses()
    # An all-null column still needs a placeholder value to index into.
    values = (
        pa.array(marginal.values, "string")
        if is_text
        else np.array(marginal.values or [0.0])
    )
    start_ranks = np.cumsum(masses) - masses
    cdf_table = _normal_cdf_table()

    def inverse_transform(
        scores: np.ndarray, null_mask: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        bins = edges.searchsorted(scores)
        ranks = np.full(len(scores), -1)
        gap_rows = np.flatnonzero((bins % 2 == 0) & ~null_mask)
        gap_bins = bins[gap_rows]
        offsets = (
            np.interp(scores[gap_rows], *cdf_table) * masses.sum()
            - start_ranks[gap_bins]
        )
        if is_text:
            ranks[gap_rows] = start_ranks[gap_bins] + offsets.clip(
                0, masses[gap_bins] - 1
            ).astype(np.int64)
            return values.take(pa.array(bins // 2, mask=null_mask)), ranks
        samples = values[bins // 2]
        lower = values[gap_bins // 2 - 1]
        samples[gap_rows] = lower + (offsets / masses[gap_bins]).clip(0, 1) * (
            samples[gap_rows] - lower
        )
        return pa.array(samples, mask=null_mask), ranks

    return inverse_transform


def _fill_rare_texts(
    df: DataFrame, text_col: str, rank_col: str, key: str, lookup_df: DataFrame
) -> DataFrame:
    """For rows with a sampled rank, set `text_col` to the rare text whose rank range contains it."""
    width = _RANKS_PER_BUCKET
    buckets = F.explode(
        F.expr(f"sequence(below div {width}, (below + count - 1) div {width})")
    )
    lookup_df = lookup_df.select(F.struct("*").alias("_rare"), buckets.alias("_bucket"))
    # Give each row without a rank a unique, non-matching join key to avoid skew.
    bucket = F.when(F.col(rank_col) >= 0, F.expr(f"{rank_col} div {width}")).otherwise(
        -column(key)
    )
    in_range = (F.col(rank_col) - F.col("_rare.below")).between(
        0, F.col("_rare.count") - 1
    )
    joined_df = df.join(lookup_df, (bucket == F.col("_bucket")) & in_range, "left")
    filled_df = joined_df.withColumn(
        text_col, F.coalesce("_rare.text", column(text_col))
    )
    return filled_df.drop("_rare", "_bucket", rank_col)


@cache
def _normal_cdf_table() -> tuple[np.ndarray, np.ndarray]:
    """Tabulate the standard normal CDF on a grid fine enough for interpolation."""
    scores = np.linspace(-8, 8, 16_001)
    return scores, np.array([_NORMAL.cdf(score) for score in scores.tolist()])


def _normal_bin_edges(marginal: Marginal) -> np.ndarray:
    """Return the boundaries between a marginal's bins as standard normal quantiles."""
    masses = marginal.masses()
    return _normal_quantiles(np.cumsum(masses)[:-1] / max(masses.sum(), 1))


def _normal_scores(marginal: Marginal) -> np.ndarray:
    """Return the normal score of each bin's mid-rank."""
    masses = marginal.masses()
    return _normal_quantiles(
        (np.cumsum(masses) - masses / 2).clip(min=0.25) / max(masses.sum(), 1)
    )


def _normal_quantiles(probabilities: np.ndarray) -> np.ndarray:
    return np.array(
        [_NORMAL.inv_cdf(p) if p else -np.inf for p in probabilities.tolist()]
    )


def _compute_score_moments(df: DataFrame, marginals: list[Marginal]) -> np.ndarray:
    """Compute one matrix per `_MOMENTS` entry. `[i][j]` uses rows with columns i and j non-null."""
    knots = [
        np.array(m.values, dtype=object if m.scale == TEXT else float)
        for m in marginals
    ]
    scores = [_normal_scores(marginal) for marginal in marginals]
    num_cols = len(marginals)

    def compute_partition_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((len(_MOMENTS), num_cols, num_cols))
        for batch in batches:
            z, non_null = np.zeros((2, num_cols, len(batch)))
            for index, values in enumerate(batch.columns):
                encoded = values.drop_null().dictionary_encode()
                distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
                bins = sum(
                    knots[index].searchsorted(distinct, side)
                    for side in ("left", "right")
                )
                non_null[index] = valid_mask = values.is_valid().to_numpy(
                    zero_copy_only=False
                )
                z[index, valid_mask] = scores[index][bins][encoded.indices.to_numpy()]
            moments += [
                non_null @ non_null.T,
                z @ non_null.T,
                z**2 @ non_null.T,
                z @ z.T,
            ]
        flat = moments.reshape(len(_MOMENTS), -1)
        yield pa.record_batch([np.arange(num_cols**2), *flat], ["pair", *_MOMENTS])

    sums_df = (
        df.select(
            *(
                cast_to_scale(m.name, m.scale).alias(f"_{i}")
                for i, m in enumerate(marginals)
            )
        )
        .mapInArrow(
            compute_partition_moments,
            "pair bigint, " + " double, ".join(_MOMENTS) + " double",
        )
        .groupBy("pair")
        .sum(*_MOMENTS)
    )
    moments = np.zeros((len(_MOMENTS), num_cols**2))
    for pair, *pair_moments in sums_df.collect():
        moments[:, pair] = pair_moments
    return moments.reshape(len(_MOMENTS), num_cols, num_cols)


def _cholesky_factor(model: Copula) -> np.ndarray:
    """Return the Cholesky factor of the latent correlation matrix, used to correlate samples."""
    attenuation = np.array(
        [_attenuation_factor(marginal) for marginal in model.marginals]
    )
    latent_corr = (
        np.array(model.correlations) / np.outer(attenuation, attenuation)
    ).clip(-1, 1)
    np.fill_diagonal(latent_corr, 1)
    # Pairwise correlations may not form a positive definite matrix, so clip the eigenvalues.
    eigenvalues, eigenvectors = np.linalg.eigh(latent_corr)
    covariance = eigenvectors * eigenvalues.clip(min=_EPSILON) @ eigenvectors.T
    stddev = np.sqrt(covariance.diagonal())
    return np.linalg.cholesky(covariance / np.outer(stddev, stddev))


def _attenuation_factor(marginal: Marginal) -> float:
    """Return the correlation between a normal sample and the score of the value it maps to.

    Discretization attenuates a low-cardinality column's correlations by this factor. Dividing by
    it before sampling lets the synthetic rows match the source correlations.
    """
    if len(marginal.values) < 2:
        return 1.0
    masses = marginal.masses()
    scores = _normal_scores(marginal)
    probs = masses / masses.sum()
    densities = np.exp(-(_normal_bin_edges(marginal) ** 2) / 2) / np.sqrt(2 * np.pi)
    return (
        np.diff(scores) @ densities / np.sqrt(probs @ scores**2 - (probs @ scores) ** 2)
    )
