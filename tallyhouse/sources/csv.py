"""Read and write UTF-8 CSV files with a header row and RFC 4180 quoting."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tallyhouse.files import Path
from tallyhouse.functions.columns import Schema, column, to_struct_type
from tallyhouse.functions.dates import parse_date_with_patterns
from tallyhouse.operators.inference import cast_to_inferred_types
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.operators.reshape import NESTED_TYPES, conform_to_schema
from tallyhouse.sources.store import Store

UNPARSED_PREFIX = "unread_"

_SUFFIX = ".csv"
_OUTPUT_FILE_PATTERN = re.compile(r"\.?(part-\d+-|_SUCCESS|_temporary).*")
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write a directory of CSV files, each with a header, overwriting previous output.

    Sort order is preserved across files in filename order. Nulls and empty strings are both written
    as empty fields, and nested values are serialized as JSON. Raises `FileExistsError` if `path`
    contains anything other than previous output, so a mistyped path cannot delete unrelated data.
    """
    entries = Path(df.sparkSession, path).names()
    if unexpected := [
        name for name in entries if not _OUTPUT_FILE_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not earlier output."
        )
    nested_cols = [f.name for f in df.schema if isinstance(f.dataType, NESTED_TYPES)]
    serialized_df = df.withColumns(
        {name: F.to_json(column(name)) for name in nested_cols}
    )
    writer = serialized_df.write.options(
        sep=separator, emptyValue="", **_CSV_OPTIONS, **_TIMESTAMP_FORMAT_OPTIONS
    )
    writer.csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    schema: Schema | None = None,
    multi_line: bool = True,
    date_patterns: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file or directory as strings, or with `schema` if given. Empty fields are null.

    With `multi_line`, quoted values may contain line breaks, but each file is read by a single
    task. Disable it for very large files without such values so that Spark can split them.

    Dates must be in ISO format unless `date_patterns` is given. In that case they are parsed by
    `apply_schema_with_date_formats` or, without a schema, reformatted by `normalize_dates`.
    """
    reader = spark.read.options(sep=separator, multiLine=multi_line, **_CSV_OPTIONS)
    raw_df = reader.csv(path, enforceSchema=False)
    if schema is None:
        return normalize_dates(raw_df, date_patterns)
    if date_patterns:
        return apply_schema_with_date_formats(raw_df, schema, date_patterns)
    return apply_schema(raw_df, schema)


def apply_schema(raw_df: DataFrame, schema: Schema) -> DataFrame:
    """Match CSV columns to the fields of `schema` and cast them to the declared types.

    Header matching ignores order, case, spaces and punctuation: `Add-on Total` matches
    `addon_total`. If any field is unmatched, columns are mapped by position, provided the column
    count equals the schema's and every header that does match is in its declared position.
    """
    expected_cols = to_struct_type(schema).names
    normalized_to_name = {_normalize_header(name): name for name in expected_cols}
    resolved_cols = [
        normalized_to_name.get(_normalize_header(header), header)
        for header in raw_df.columns
    ]
    if set(expected_cols) <= set(resolved_cols):
        return conform_to_schema(raw_df.toDF(*resolved_cols), schema)
    positions_match = all(
        name == expected or name not in expected_cols
        for name, expected in zip(resolved_cols, expected_cols)
    )
    if len(resolved_cols) == len(expected_cols) and positions_match:
        return conform_to_schema(raw_df.toDF(*expected_cols), schema)
    raise ValueError(
        f"The headings {raw_df.columns} do not fit the columns {expected_cols}."
    )


def apply_schema_with_date_formats(
    raw_df: DataFrame, schema: Schema, patterns: Sequence[str]
) -> DataFrame:
    """Like `apply_schema`, but parse dates using any of `patterns`, such as `dd.MM.yyyy`.

    Each date column gets an extra `unread_<column>` column holding values that match no pattern.
    Unparseable dates become null without failing the job or affecting the rest of the row.
    """
    fields = to_struct_type(schema)
    date_cols = [field.name for field in fields if isinstance(field.dataType, DateType)]
    read_fields = [
        StructField(f.name, StringType()) if f.name in date_cols else f for f in fields
    ]
    parsed_dates = {
        name: parse_date_with_patterns(name, patterns) for name in date_cols
    }
    unparsed_dates = {
        UNPARSED_PREFIX + name: F.when(parsed.isNull(), column(name))
        for name, parsed in parsed_dates.items()
    }
    return (
        apply_schema(raw_df, StructType(read_fields))
        .withColumns(unparsed_dates)
        .withColumns(parsed_dates)
    )


def normalize_dates(raw_df: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Convert date strings to ISO format in data whose schema is not yet known.

    Applies to columns in which most non-null values match one of `patterns`, detected in one scan.
    """
    if not patterns or not raw_df.columns:
        return raw_df
    parsed_dates = {
        name: parse_date_with_patterns(name, patterns) for name in raw_df.columns
    }
    date_flags = raw_df.agg(
        *(
            2 * F.count(parsed) > F.count(column(n))
            for n, parsed in parsed_dates.items()
        )
    ).first()
    date_cols = [name for name, is_date in zip(parsed_dates, date_flags) if is_date]
    return raw_df.withColumns(
        {n: F.coalesce(parsed_dates[n].cast("string"), column(n)) for n in date_cols}
    )


def with_record_numbers(raw_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based record numbers to a DataFrame read directly from files, in filename order."""
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return add_row_numbers(
        raw_df.withColumn("_place", position), ["_place"], output_col
    ).drop("_place")


def _normalize_header(header: str) -> str:
    return re.sub(r"[\W_]", "", header).lower()


@dataclass(frozen=True)
class CsvStore(Store):
    """A directory of CSV tables, each stored as a file or subdirectory named `<table>.csv`.

    Tables listed in `schemas` are read with that schema; column types are inferred for the rest.
    """

    spark: SparkSession
    root: str
    separator: str = ","
    schemas: Mapping[str, Schema] = field(default_factory=dict, repr=False)
    multi_line: bool = True
    date_patterns: Sequence[str] = ()

    def address(self) -> str:
        return f"csv:{Path(self.spark, self.root).qualified()}"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}{_SUFFIX}"

    def tables(self) -> list[str]:
        """List the names of the tables in the directory."""
        entries = sorted(Path(self.spark, self.root).names())
        return [
            entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
        ]

    def read_text(self, table: str) -> DataFrame:
        """Read the table with its original headers and all columns as strings."""
        read_options = {
            "multi_line": self.multi_line,
            "date_patterns": self.date_patterns,
        }
        return read_csv(
            self.spark, self.location(table), self.separator, **read_options
        )

    def read(self, table: str) -> DataFrame:
        if table in self.schemas:
            return apply_schema(self.read_text(table), self.schemas[table])
        return cast_to_inferred_types(self.read_text(table))

    def replace(self, table: str, df: DataFrame) -> None:
        write_csv(df, self.location(table), self.separator)

    def register_views(self, typed: bool = True) -> dict[str, DataFrame]:
        """Register each table as a temp view of the same name and return the DataFrames by name."""
        read = self.read if typed else self.read_text
        tables = {table: read(table) for table in self.tables()}
        for table, df in tables.items():
            df.createOrReplaceTempView("`" + table.replace("`", "``") + "`")
        return tables
