"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from tests.helpers import table

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = """
    doc Match found fields ranges bytes start id hash label node value group leaks
""".split()


def generate_words(
    seed, count, syllables="ba co di fu ge hi jo ku la me ni po ra su te vi"
):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(seed, count=80, **kwargs):
    words = generate_words(seed, count, **kwargs)
    sentences = (" ".join(words[start : start + 9]) for start in range(0, count, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents_df(texts):
    return table(DOCS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def assert_conflicting_columns_preserved(rows, replaced=()):
    for row in rows:
        assert all(
            row[name] == name
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in replaced
        )
