"""A two-level language identifier, trained on a sample and applied in a single scan.

Predicting the family first means each second-level SVM only separates two closely related
languages, and requires far fewer SVMs than one-vs-one classification over all languages. Each SVM
is trained in its own task.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, literal_array
from tallyhouse.llm.frames import Workspace, with_struct_fields
from tallyhouse.llm.language.svm import Tournament, Vector, gram_vector, fit_linear_svm
from tallyhouse.llm.models import Model
from tallyhouse.llm.tasks import map_texts
from tallyhouse.operators.ranking import RANK_COLUMN, top_n_per_group

UNDETERMINED = "und"
MAX_PER_LANGUAGE = 1_000
# Limit the sample and model size. Each pair of families or of related languages takes 64 KB.
MAX_LANGUAGES, MAX_MACHINES = 256, 2_048

# ISO 639-1 codes by family. Any other language forms a family of its own.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Indo-Aryan": "as bn gu hi mr ne or pa sd si ur",
    "Iranian": "fa ku ps tg",
    "Uralic": "et fi hu",
    "Turkic": "az ba kk ky tk tr tt ug uz",
    "Semitic": "am ar he mt ti",
    "Dravidian": "kn ml ta te",
    "Austronesian": "id jv mg mi ms su tl",
    "Bantu": "rw sn sw xh zu",
}

# Each training text is augmented with a short excerpt so the SVMs also handle very short inputs.
_EXCERPT_WORDS = 4
# Key of the top-level classifier, which predicts the family.
_ROOT_TOURNAMENT = ""


@dataclass(frozen=True)
class LanguageModel(Model):
    """A one-vs-one classifier over families, plus one over the languages of each family."""

    tournaments: Mapping[str, Tournament]

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        text: str = "text",
        lang: str = "lang",
        families: Mapping[str, str] = FAMILIES,
        max_per_language: int = MAX_PER_LANGUAGE,
    ) -> "LanguageModel":
        """Train on at most `max_per_language` distinct texts per language, sampled by hash.

        Rows with a null language or no letters are ignored. For the family-level classifier, that
        quota is split among the languages of each family. `families` maps each family to its
        space-separated codes; a code such as `pt-BR` is looked up by its primary subtag.
        """
        labelled_df = docs_df.select(
            column(lang).cast("string").alias("lang"), column(text).alias("text")
        )
        labelled_df = labelled_df.dropna().filter(F.col("text").rlike(r"\p{L}"))
        with Workspace() as workspace:
            sample_df = workspace.store(
                _sample_vectors(labelled_df, max_per_language, workspace)
            )
            family_by_language = {
                row.lang: _get_language_family(row.lang, families)
                for row in sample_df.select("lang").distinct().collect()
            }
            classes = defaultdict(set)
            for language, family in family_by_language.items():
                classes[_ROOT_TOURNAMENT].add(family)
                classes[family].add(language)
            svms = _train_pairwise_svms(sample_df, classes, max_per_language)
        return cls(
            {
                name: Tournament.of(members, svms[name])
                for name, members in classes.items()
            }
        )

    def identify(self, docs_df: DataFrame, text: str = "text") -> DataFrame:
        """Add `lang_pred` and a `score` from 0 to 1 that increases with the decision margins.

        Texts that are null or have no letters get `und` with score 0, as do all texts if the model
        has no languages. Exact ties are broken alphabetically. Duplicate rows are preserved,
        existing columns of the same name are replaced, and empty input yields empty output.
        """
        return with_struct_fields(
            docs_df, map_texts(self.predict, "lang_pred string, score double", text)
        )

    def predict(self, text: str) -> tuple[str, float]:
        vector = gram_vector(text)
        if vector is None or not self.tournaments:
            return UNDETERMINED, 0.0
        family, family_score = self.tournaments[_ROOT_TOURNAMENT].winner(vector)
        language, score = self.tournaments[family].winner(vector)
        return language, family_score * score

    def _contents(self) -> tuple[dict, Sequence[np.ndarray]]:
        arrays = [
            array
            for clf in self.tournaments.values()
            for array in (clf.pairs, clf.weights)
        ]
        return {name: clf.classes for name, clf in self.tournaments.items()}, arrays

    @classmethod
    def _restored(cls, metadata: dict, arrays: Sequence[np.ndarray]) -> "LanguageModel":
        classifiers = map(Tournament, metadata.values(), arrays[::2], arrays[1::2])
        return cls(dict(zip(metadata, classifiers)))


def _get_language_family(language: str, families: Mapping[str, str]) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next(
        (name for name, codes in families.items() if code in codes.split()),
        f"({language})",
    )


def _sample_vectors(
    labelled_df: DataFrame, max_per_language: int, workspace: Workspace
) -> DataFrame:
    """Sample texts by hash alone and vectorize them into `lang`, `place`, `indices`, `values`."""
    hashed_df = labelled_df.withColumn("hash", F.xxhash64("text"))
    sampled_keys_df = workspace.store(
        _select_lowest_hashes(
            workspace.store(hashed_df.drop("text").distinct()), max_per_language
        )
    )
    vectors = map_texts(
        _vectorize_with_excerpt,
        "array<struct<indices: array<int>, values: array<float>>>",
        "text",
    )
    texts_df = hashed_df.join(F.broadcast(sampled_keys_df), ["lang", "hash"]).distinct()
    return texts_df.select("lang", RANK_COLUMN, F.inline(vectors))


def _select_lowest_hashes(hashes_df: DataFrame, max_per_language: int) -> DataFrame:
    """Return the `max_per_language` lowest hashes per language, with their rank in `place`.

    Hashes are uniformly distributed, so a threshold filter leaves about twice that many to sort.
    """
    counts = dict(hashes_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are over {MAX_LANGUAGES} languages.")
    thresholds = [
        ((2 * max_per_language + 100) / count - 0.5) * 2**64
        for count in counts.values()
    ]
    threshold_map = F.map_from_arrays(
        literal_array(counts, "string"), literal_array(thresholds, "double")
    )
    candidates_df = hashes_df.filter(F.col("hash") <= threshold_map[F.col("lang")])
    return top_n_per_group(candidates_df, ["lang"], ["hash"], max_per_language)


def _vectorize_with_excerpt(text: str) -> list[Vector]:
    excerpt = text[len(text) // 2 :].split(maxsplit=_EXCERPT_WORDS + 1)[
        1 : _EXCERPT_WORDS + 1
    ]
    return [vector for vector in map(gram_vector, (text, " ".join(excerpt))) if vector]


def _train_pairwise_svms(
    sample_df: DataFrame, classes: Mapping[str, set[str]], max_per_class: int
) -> Mapping:
    """Train one SVM per class pair and return the weights keyed by classifier name, then pair."""
    pairs = [
        (name, first, second)
        for name, members in classes.items()
        for first, second in combinations(sorted(members), 2)
    ]
    if len(pairs) > MAX_MACHINES:
        raise ValueError(
            f"These languages need over {MAX_MACHINES} machines. Name their families."
        )
    svms = defaultdict(dict)
    if pairs:
        examples_df = sample_df.select(
            "*",
            F.inline(
                _build_language_pair_map(pairs, classes, max_per_class)[F.col("lang")]
            ),
        )
        grouped = examples_df.filter(F.col(RANK_COLUMN) <= F.col("quota")).groupBy(
            "duel"
        )
        trained = grouped.applyInArrow(
            _train_pair, "duel int, weights array<float>"
        ).toArrow()
        for pair_id, weights in zip(
            trained["duel"].to_pylist(), trained["weights"].to_numpy()
        ):
            name, first, second = pairs[pair_id]
            svms[name][first, second] = weights
    return svms


def _build_language_pair_map(
    pairs: list[tuple[str, str, str]],
    classes: Mapping[str, set[str]],
    max_per_class: int,
) -> Column:
    """Map each language to its class pairs, with its label (+1 or -1) and sample quota in each."""
    entries = defaultdict(list)
    for pair_id, (name, first, second) in enumerate(pairs):
        for class_name, label in ((first, 1), (second, -1)):
            languages = (
                classes[class_name] if name == _ROOT_TOURNAMENT else {class_name}
            )
            for language in languages:
                quota = max(max_per_class // len(languages), 1)
                entries[language].append(
                    {"duel": pair_id, "sign": label, "quota": quota}
                )
    entries_col = literal_array(
        entries.values(), "array<struct<duel: int, sign: int, quota: int>>"
    )
    return F.map_from_arrays(literal_array(entries.keys(), "string"), entries_col)


def _train_pair(examples: pa.Table) -> pa.Table:
    ranks, languages, labels = (
        examples[name].to_pylist() for name in (RANK_COLUMN, "lang", "sign")
    )
    vectors = list(zip(examples["indices"].to_numpy(), examples["values"].to_numpy()))
    # Sort deterministically so that a retried task learns the same weights.
    order = sorted(
        range(len(labels)), key=lambda i: (ranks[i], languages[i], len(vectors[i][0]))
    )
    weights = fit_linear_svm([vectors[i] for i in order], [labels[i] for i in order])
    return pa.table({"duel": examples["duel"][:1], "weights": pa.array([weights])})
