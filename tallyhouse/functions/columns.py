"""Helpers for referencing columns and embedding small literals in a query plan."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnOrName = Column | str
Schema = StructType | str


def column(source: ColumnOrName) -> Column:
    """Return `source` as a Column, quoting names so that dots and spaces are treated literally."""
    if isinstance(source, Column):
        return source
    return F.col("`" + source.replace("`", "``") + "`")


def to_struct_type(schema: Schema) -> StructType:
    """Parse a DDL string into a `StructType`, or return an existing `StructType` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def make_struct(**fields: Column | str | int | None) -> Column:
    """Build a struct from the given fields, converting non-Column values to literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def literal_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal as a single plan node; `lit` would create one node per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
