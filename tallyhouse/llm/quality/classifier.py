"""Train a document quality classifier on a labelled sample and score a corpus in a single scan."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.functions.columns import column
from tallyhouse.llm.frames import Workspace, document_key, unique_column_name
from tallyhouse.llm.models import Model
from tallyhouse.llm.quality import features
from tallyhouse.llm.quality.factorisation import FactorisationMachine
from tallyhouse.llm.tasks import map_texts

THRESHOLD = 0.3
MAX_EXAMPLES = 10_000
RANK = 8


@dataclass(frozen=True)
class QualityModel(Model):
    """A factorisation machine (about 1 MB) and the metadata columns it uses as features."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
        metadata: Sequence[str] = (),
        max_examples: int = MAX_EXAMPLES,
        rank: int = RANK,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on at most `max_examples` labelled documents, sampled by a hash of their ids.

        `labels` contains `id_col` and a `label_col` of 0 or 1. Other labels and null ids are
        ignored, conflicting labels resolve to 0, and rows are deduplicated. Ids are sampled before
        any text is read, so only the sample's feature vectors are collected to the driver.
        `metadata` lists extra feature columns: numeric columns are bucketed on a log scale, and all
        others are treated as categorical.
        """
        id_labels = labels.select(
            column(id_col).alias("id"), column(label_col).cast("int").alias("label")
        )
        valid_labels = id_labels.filter(F.col("label").isin(0, 1))
        id_labels = valid_labels.groupBy("id").agg(F.min("label").alias("label"))
        matched_labels = id_labels.join(
            docs.select(column(id_col).alias("id")).distinct(), "id", "left_semi"
        )
        keyed_docs = docs.select(
            document_key(id_col, text_col).alias("doc"),
            column(text_col).alias("text"),
            _metadata_hashes(docs, metadata).alias("metadata"),
        )
        vector = map_texts(
            features.vector,
            "indices array<int>, values array<float>",
            "text",
            F.col("metadata"),
        )
        with Workspace() as workspace:
            sampled_labels = workspace.store(
                matched_labels.orderBy(F.xxhash64(F.lit(seed), "id")).limit(
                    max_examples
                )
            )
            sample = keyed_docs.join(
                F.broadcast(sampled_labels), F.col("doc.id") == F.col("id")
            )
            vectors = workspace.store(
                sample.select("doc", "label", vector.alias("vector")).distinct()
            )
            # Multiple rows may share an id, so apply the limit to the rows as well.
            if vectors.count() > max_examples:
                vectors = vectors.orderBy(F.xxhash64("doc", "vector")).limit(
                    max_examples
                )
            ranked = vectors.select(
                "vector.*", "label", F.xxhash64("doc", "vector").alias("rank")
            )
            table = ranked.toArrow().sort_by("rank").drop_columns("rank")
        examples = list(zip(*(values.to_numpy() for values in table.columns)))
        model = FactorisationMachine.fit(examples, features.DIMENSIONS, rank, seed)
        return cls(model, tuple(metadata))

    def score(
        self, docs: DataFrame, text_col: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add `score` (probability of label 1) and `predicted` (1 if `score >= threshold`, else 0).

        Null text is treated as empty, and null or missing metadata is its own category. A model
        trained without labels scores every row 0.5. Duplicate rows are preserved, existing columns
        with these names are overwritten, and empty input produces empty output.
        """
        scored = docs.withColumn("score", self._chance(docs, text_col))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def accepted(
        self, docs: DataFrame, text_col: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring at least `threshold`, preserving the input schema."""
        score_col = unique_column_name(docs, "score")
        scored = docs.withColumn(score_col, self._chance(docs, text_col))
        return scored.filter(F.col(score_col) >= threshold).drop(score_col)

    def _chance(self, docs: DataFrame, text_col: str) -> Column:
        model = self.machine

        def predict_probability(text: str, metadata: list[int]) -> float:
            return model.probability(*features.vector(text, metadata))

        return map_texts(
            predict_probability,
            "double",
            text_col,
            _metadata_hashes(docs, self.metadata),
        )

    def _contents(self) -> tuple[dict, Sequence[np.ndarray]]:
        return {"metadata": self.metadata}, astuple(self.machine)

    @classmethod
    def _restored(cls, params: dict, arrays: Sequence[np.ndarray]) -> "QualityModel":
        return cls(FactorisationMachine(*arrays), tuple(params["metadata"]))


def _metadata_hashes(docs: DataFrame, names: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        if name not in docs.columns:
            return F.lit(None)
        value = column(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.signum(value) * F.rint(F.log2(F.abs(value.cast("double")) + 1))
        return value

    return F.array(*(F.hash(F.lit(name), to_category(name)) for name in names)).cast(
        "array<int>"
    )
