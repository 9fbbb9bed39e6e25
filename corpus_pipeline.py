"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mask and tokenize.

Each stage consumes the full output of the previous one. Every stage returns an empty result for
empty input, treats null text as an empty string, and passes extra columns through unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cli.main import build_parser, run_command
from tallyhouse.functions.columns import let, make_struct
from tallyhouse.llm import pii
from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.decontamination.leaks import drop_contaminated
from tallyhouse.llm.frames import Workspace, materialize, with_struct_fields
from tallyhouse.llm.queries import train_quality_model
from tallyhouse.llm.simhash.dedup import drop_near_duplicates
from tallyhouse.llm.stages import refresh_stages
from tallyhouse.operators.reshape import ensure_min_partitions
from tallyhouse.sources.parquet import ParquetStore


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels in `sf_dir`; keep all if unlabeled."""
    return train_quality_model(spark, sf_dir).accepted(ensure_min_partitions(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return drop_contaminated(
        ensure_min_partitions(docs), ParquetStore(spark, sf_dir).read("benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type and recompute `n_chars`. Rows without PII are unchanged."""
    original_length = (
        F.col("n_chars") if "n_chars" in docs.columns else F.length("text")
    )

    def build_masked_struct(masked: Column) -> Column:
        updated_length = F.when(masked != F.col("text"), F.length(masked)).otherwise(
            original_length
        )
        return make_struct(text=masked, n_chars=updated_length.cast("long"))

    return with_struct_fields(
        docs,
        let(pii.mask_spans("text", pii.detect_pii_spans("text")), build_masked_struct),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize `text`, replacing it with `token_ids`, `n_tokens` and a `lossless` round-trip flag.

    Existing columns with these names are overwritten.
    """
    return with_struct_fields(docs, Tokenizer(spark).encode_checked("text")).drop(
        "text"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]
SIDE_TABLES = {"quality": ["labels"], "decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = ParquetStore(spark, sf_dir).read("documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with Workspace() as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), f"corpus-{last_name}")


def prepare(source: ParquetStore, target: ParquetStore) -> None:
    """Run all stages on the documents in SOURCE, writing one table per stage to TARGET.

    A rerun resumes after an interruption and recomputes only the stages whose inputs have changed.
    The stage_report table records each stage's input and output row counts.
    """
    target.replace("stage_report", refresh_stages(STAGES, source, target, SIDE_TABLES))


if __name__ == "__main__":
    run_command(build_parser("corpus_pipeline.py", __doc__, [prepare]), None)
