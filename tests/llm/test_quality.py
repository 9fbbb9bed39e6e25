from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from tallyhouse.llm.quality.classifier import QualityModel
from tallyhouse.llm.quality.factorisation import FactorisationMachine
from tests.helpers import (
    NO_COALESCE_CONFIG,
    to_multiset,
    collect_tuples,
    override_spark_conf,
    table,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_text(seed):
    """Generate clean prose for even seeds and corrupted prose for odd seeds."""
    text = generate_prose(seed, 20 + seed % 90)
    corrupted = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        text[:6] * 60,
    ]
    return corrupted[seed % 3] if seed % 2 else text


@pytest.fixture(scope="module")
def training():
    docs = table(
        DOCS_SCHEMA,
        [(n, generate_text(n)) for n in [*range(200), 0, 0]]
        + [(None, "x"), (900, None)],
    )
    labels = [(n, 1 - n % 2) for n in range(200)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (900, 0),
        (4, 7),
    ]
    return with_conflicting_columns(docs), table(LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(training):
    return QualityModel.fit(*training, max_examples=150)


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    machine = FactorisationMachine(
        np.array([0.3]), rng.normal(size=30), rng.normal(size=(30, 4))
    )
    x = dict(zip([2, 3, 11, 17, 29], rng.normal(size=5)))
    interaction_sum = sum(
        machine.factors[i] @ machine.factors[j] * x[i] * x[j]
        for i, j in combinations(x, 2)
    )
    expected = 0.3 + sum(machine.weights[i] * x[i] for i in x) + interaction_sum
    indices, values = map(np.array, zip(*x.items()))
    assert machine.log_odds(indices, values) == pytest.approx(expected)


def test_factorisation_machine_learns_xor_interaction():
    cases = [(np.array([a, 2 + b]), np.ones(2), a ^ b) for a in (0, 1) for b in (0, 1)]
    machine = FactorisationMachine.fit(cases * 20, dimensions=4, rank=4, seed=0)
    assert all(abs(machine.probability(i, v) - label) < 0.2 for i, v, label in cases)


def test_classifies_unseen_documents(model):
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, [(n, generate_text(n)) for n in range(1000, 1200)])
    )
    accepted_rows = model.accepted(docs).collect()
    assert sorted(row.doc_id for row in accepted_rows) == list(range(1000, 1200, 2))
    assert_conflicting_columns_preserved(accepted_rows)


def test_scores_edge_case_texts(model):
    texts = [None, "", " \n", "😀", generate_prose(0, 60_000), "same", "same"]
    scored = sorted(
        model.score(
            make_documents_df(texts).selectExpr("*", "'old' AS score")
        ).collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert scored[0].score == scored[1].score and scored[5].score == scored[6].score
    assert scored[4].predicted == 1


def test_model_is_independent_of_partitioning(training, model):
    with override_spark_conf(NO_COALESCE_CONFIG):
        refitted_model = QualityModel.fit(
            *(df.repartition(3) for df in training), max_examples=150
        )
    assert np.array_equal(refitted_model.machine.factors, model.machine.factors)


def test_learns_from_metadata_features():
    rows = [(n, "same text", ["wiki", None][n % 2], float("nan")) for n in range(40)]
    docs = table(f"{DOCS_SCHEMA}, site string, rank double", rows)
    labels = table(LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(30)])
    scored = QualityModel.fit(docs, labels, metadata=["site", "rank"]).score(docs)
    assert to_multiset(scored.select("site", "predicted").distinct()) == to_multiset(
        [("wiki", 1), (None, 0)]
    )


def test_accepts_all_documents_when_fitted_without_labels():
    docs = make_documents_df(["any text"])
    untrained_model = QualityModel.fit(docs, table(LABELS_SCHEMA, []))
    assert collect_tuples(untrained_model.score(docs)) == [(0, "any text", 0.5, 1)]


def test_load_preserves_scores_and_rejects_version_mismatch(spark, model, tmp_path):
    path = str(tmp_path / "quality.npz")
    docs = make_documents_df([generate_text(300), generate_text(301), None])
    saved_model = QualityModel(model.machine, ("doc_id",))
    saved_model.save(spark, path)

    assert to_multiset(QualityModel.load(spark, path).score(docs)) == to_multiset(
        saved_model.score(docs)
    )
    with mock.patch.object(QualityModel, "VERSION", 0), pytest.raises(
        ValueError, match="version"
    ):
        QualityModel.load(spark, path)
