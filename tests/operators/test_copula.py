from statistics import NormalDist

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import copula
from tallyhouse.operators.marginals import TEXT, fit_marginals, cast_to_scale, get_scale
from tallyhouse.plans.devices.orders import ID_COLUMNS
from tallyhouse.plans.devices.queries import copula_fit_detected_roles, typed_ingest
from tests.helpers import (
    NO_COALESCE_CONFIG,
    to_multiset,
    collect_tuples,
    override_spark_conf,
    table,
)


def to_pandas(df):
    """Convert to a pandas DataFrame, casting numeric and date columns to floats."""
    cast_columns = [
        cast_to_scale(f.name, get_scale(f.dataType)).alias(f.name) for f in df.schema
    ]
    return df.select(*cast_columns).toArrow().to_pandas()


@pytest.fixture(scope="module")
def orders(spark, medium_dir):
    return typed_ingest(spark, medium_dir).drop(*ID_COLUMNS)


@pytest.fixture(scope="module")
def model(orders):
    return copula.fit(orders)


@pytest.fixture(scope="module")
def source(orders):
    return to_pandas(orders)


@pytest.fixture(scope="module")
def drawn(spark, model):
    return to_pandas(copula.sample(spark, model, 200_000, seed=1, key="id").drop("id"))


def test_correlations_match_exact_normal_score_correlations(spark, model, source):
    numeric_pdf = source.select_dtypes("number")
    percentile_ranks = (numeric_pdf.rank() - 0.5) / numeric_pdf.count()
    expected = percentile_ranks.map(NormalDist().inv_cdf, na_action="ignore").corr()
    pairs = [
        pair
        for pair in collect_tuples(model.pairs(spark))
        if {*pair[:2]} <= {*numeric_pdf}
    ]
    assert len(pairs) == 21
    for a, b, pair_count, correlation in pairs:
        assert pair_count == len(numeric_pdf[[a, b]].dropna())
        assert correlation == pytest.approx(expected[a][b], abs=0.005)


def test_model_with_detected_roles_includes_all_non_id_columns(
    spark, medium_dir, source
):
    percentile_ranks = (source.rank() - 0.5) / source.count()
    expected = percentile_ranks.map(NormalDist().inv_cdf, na_action="ignore").corr()
    pairs = collect_tuples(copula_fit_detected_roles(spark, medium_dir))
    assert len(source.columns) == 15 and len(pairs) == 15 * 14 / 2
    assert {name for pair in pairs for name in pair[:2]} == set(source.columns)
    for a, b, pair_count, correlation in pairs:
        assert pair_count == len(source[[a, b]].dropna())
        assert correlation == pytest.approx(expected[a][b], abs=0.005)


def test_sample_preserves_marginal_distributions(model, source, drawn):
    for marginal in model.marginals:
        real = source[marginal.name]
        synthetic = drawn[marginal.name]
        assert synthetic.isna().mean() == pytest.approx(real.isna().mean(), abs=0.005)
        real = real.value_counts(normalize=True)
        synthetic = synthetic.value_counts(normalize=True)
        assert (
            real.index.min() <= synthetic.index.min()
            and synthetic.index.max() <= real.index.max()
        )
        if marginal.scale == TEXT or len(real) <= copula.DEFAULT_RESOLUTION:
            assert set(synthetic.index) <= set(real.index)
        frequency_diffs = real.sub(synthetic, fill_value=0).sort_index()
        assert (
            frequency_diffs if marginal.scale == TEXT else frequency_diffs.cumsum()
        ).abs().max() < 0.01


def test_sample_preserves_rank_correlations(source, drawn):
    real_corr, synthetic_corr = (
        pdf.select_dtypes("number").corr("spearman") for pdf in (source, drawn)
    )
    assert real_corr["unit_price"]["total_price"] > 0.5
    assert (real_corr - synthetic_corr).abs().max().max() < 0.06


def test_sample_rarely_duplicates_source_rows(source, drawn):
    assert len(pd.merge(drawn, source.drop_duplicates())) < 0.001 * len(drawn)


def test_model_is_independent_of_partitioning(orders, model):
    with override_spark_conf(NO_COALESCE_CONFIG):
        assert copula.fit(orders.repartition(5)) == model


def test_saved_model_samples_same_rows_regardless_of_task_count(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = copula.Copula.load(spark, str(tmp_path / "model"))
    rows = collect_tuples(copula.sample(spark, model, 25_001, seed=-1, key="id"))

    with override_spark_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert (
            collect_tuples(
                copula.sample(spark, loaded_model, 25_001, seed=-1, key="id").coalesce(
                    1
                )
            )
            == rows
        )
    assert [row[0] for row in rows] == list(range(1, 25_002))
    assert collect_tuples(copula.sample(spark, model, 25_001, seed=2, key="id")) != rows


def test_fit_handles_constant_all_null_and_identical_columns(spark):
    df = table(
        "a int, `a.copy` int, same string, none date, gap double",
        [(n, n, "x", None, float("nan") if n % 2 else 1.0) for n in range(200)],
    )
    synthetic_df = copula.sample(spark, copula.fit(df), 2000, seed=0, key="id")
    assert to_multiset(
        synthetic_df.select("same", "none", "gap").distinct()
    ) == to_multiset([("x", None, 1.0), ("x", None, None)])
    assert synthetic_df.agg(F.corr("a", "`a.copy`")).first()[0] > 0.999


def test_marginal_size_is_bounded_for_high_cardinality_column(spark):
    df = spark.range(100_000).select(F.expr("if(id % 3 = 0, -1, id)").alias("value"))
    [marginal], _ = fit_marginals(df, resolution=300)
    assert len(marginal.values) < 240 and marginal.masses().sum() == 100_000
    assert (marginal.values[0], marginal.counts[0]) == (-1, 33_334)
    assert marginal.values[-2:] == [99_997, 99_998]


def test_model_preserves_rare_values_and_extremes(spark, large_dir):
    orders = typed_ingest(spark, large_dir).select("addons", "total_price")
    (addons, prices), _ = fit_marginals(orders, copula.DEFAULT_RESOLUTION)
    source = to_pandas(orders)
    assert (
        set(addons.values) == set(source["addons"].dropna())
        and len(addons.values) > 200
    )
    assert [prices.values[0], prices.values[-1]] == list(
        source["total_price"].agg(["min", "max"])
    )


def test_strings_beyond_marginal_resolution_are_sampled_at_source_frequencies(
    spark, tmp_path
):
    counts = {f"word {n}": 1 + n % 3 * 40 for n in range(60)}
    df = table(
        "word string", [(word,) for word, count in counts.items() for _ in range(count)]
    )
    copula.fit(df, resolution=4).save(spark, str(tmp_path))
    model = copula.Copula.load(spark, str(tmp_path))
    assert len(model.marginals[0].values) < 25

    synthetic_df = copula.sample(
        spark, model, 100 * sum(counts.values()), seed=0, key="id"
    )
    sampled_counts = dict(collect_tuples(synthetic_df.groupBy("word").count()))
    assert sampled_counts.keys() == counts.keys() and sum(
        sampled_counts.values()
    ) == 100 * sum(counts.values())
    assert all(
        abs(sampled_counts[word] - 100 * n) < 45 * n**0.5 for word, n in counts.items()
    )
