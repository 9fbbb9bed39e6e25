import numpy as np
import pytest

from tallyhouse.llm.language.identifier import LanguageModel
from tests.helpers import NO_COALESCE_CONFIG, collect_tuples, override_spark_conf, table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic languages with real language codes. Related languages share most of their syllables.
SYLLABLES = {
    "es": "la de que ra do mi ción ño",
    "pt-BR": "la de que ra do mi ção nho",
    "it": "la de che ra do mi zione gno",
    "ru": "на по ли то ст ов ый это",
    "uk": "на по ли то ст ів ий ї",
    "klingon": "tlh qa gh wI Hu",
}
LABELLED_SCHEMA = "text string, lang string"


def samples(seeds):
    return [
        (generate_prose(seed, 30, syllables=syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def training():
    edge_case_rows = [(None, "es"), ("123", "digits"), ("words", None)]
    return with_conflicting_columns(
        table(LABELLED_SCHEMA, samples(range(40)) + samples([0] * 50) + edge_case_rows)
    )


@pytest.fixture(scope="module")
def model(training):
    return LanguageModel.fit(training, max_per_language=30)


def test_trains_only_family_level_and_within_family_classifiers(model):
    assert {
        family: list(classifier.classes)
        for family, classifier in model.tournaments.items()
    } == {
        "": ["(klingon)", "Romance", "Slavic"],
        "Romance": ["es", "it", "pt-BR"],
        "Slavic": ["ru", "uk"],
        "(klingon)": ["klingon"],
    }


def test_distinguishes_related_languages_in_unseen_texts(model):
    predictions = model.identify(
        with_conflicting_columns(table(LABELLED_SCHEMA, samples(range(100, 150))))
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )
    assert_conflicting_columns_preserved(predictions)


def test_identify_handles_edge_case_texts(model):
    mostly_ukrainian = generate_prose(
        0, 2_000, syllables=SYLLABLES["es"]
    ) + generate_prose(0, 60_000, syllables=SYLLABLES["uk"])
    texts = [None, "", "12 ½ 😀 Ⅷ", "ÇÃONHO", "ÇÃONHO", mostly_ukrainian]
    predictions = sorted(
        model.identify(
            make_documents_df(texts).selectExpr("*", "'old' AS score")
        ).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "pt-BR",
        "pt-BR",
        "uk",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0]


def test_model_is_independent_of_partitioning(training, model):
    with override_spark_conf(NO_COALESCE_CONFIG):
        refitted = LanguageModel.fit(training.repartition(3), max_per_language=30)
    for family, classifier in model.tournaments.items():
        assert np.array_equal(refitted.tournaments[family].weights, classifier.weights)


def test_single_language_model_predicts_that_language():
    docs_df = table(LABELLED_SCHEMA, [("text", "en")])
    assert collect_tuples(LanguageModel.fit(docs_df).identify(docs_df)) == [
        ("text", "en", "en", 1)
    ]


def test_save_load_round_trip_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "languages.npz"))
    loaded = LanguageModel.load(spark, str(tmp_path / "languages.npz"))
    assert all(
        loaded.predict(text) == model.predict(text) for text, _ in samples([100, 101])
    )
