"""JSON message serialization and parsing for batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from tallyhouse.functions.columns import ColumnOrName, Schema, to_struct_type

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
}
_LOCAL_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_JSON_PREFIX_PATTERN = r"\A(?:[-0-9\[{]|true\z|false\z)"
_DOUBLE_PRECISION_DIGITS = 15
_CHECKSUM_FIELD = "_seal"


def encode_json(*columns: ColumnOrName) -> Column:
    """Serialize `columns` as compact JSON, omitting nulls and truncating times to milliseconds."""
    return F.to_json(F.struct(*columns), _JSON_WRITE_OPTIONS)


def decode_json(df: DataFrame, payload_col: str, schema: Schema) -> DataFrame:
    """Replace the string or UTF-8 column `payload_col` with the top-level fields of `schema`.

    No rows are dropped. A missing or mistyped field becomes null without affecting the others. If
    the payload is not exactly one complete JSON object, all fields are null. This is stricter than
    `from_json`, which coerces `"12"` to a number and 12 to a string, and ignores trailing content.
    """
    fields = to_struct_type(schema)
    other_cols = [name for name in df.columns if name != payload_col]
    raw_json = F.col(payload_col).cast("string")
    # Use a generator so the payload is parsed only once. A plain column would be parsed again
    # for each reference in a downstream filter.
    parsed_df = df.select(
        "*", F.inline(F.array(_parse_with_checksum(raw_json, fields)))
    )
    record = F.when(
        F.get("_items", 1)[_CHECKSUM_FIELD] == F.col(_CHECKSUM_FIELD),
        F.get("_items", 0),
    )
    return parsed_df.select(
        *other_cols,
        *(
            _cast_to_field_type(record[f.name], f, raw_json).alias(f.name)
            for f in fields
        ),
    )


def _parse_with_checksum(raw_json: Column, fields: StructType) -> Column:
    """Parse `raw_json` into the array `_items`, with its checksum (`_seal`) appended as a sentinel.

    The checksum is the second element only if the input is a single complete JSON value.
    """
    item_schema = StructType(
        [StructField(f.name, _get_parse_type(f.dataType)) for f in fields]
    )
    checksum = F.crc32(raw_json.cast("binary"))
    wrapped_json = F.concat(
        F.lit("["), raw_json, F.lit(f',{{"{_CHECKSUM_FIELD}":'), checksum, F.lit("}]")
    )
    items = F.from_json(
        wrapped_json,
        ArrayType(item_schema.add(_CHECKSUM_FIELD, LongType())),
        _STRICT_JSON_OPTIONS,
    )
    return F.struct(items.alias("_items"), checksum.alias(_CHECKSUM_FIELD))


def _get_parse_type(target_type: DataType) -> DataType:
    """Return the type to parse a field as. Doubles, unlike decimals, reject quoted numbers."""
    if (
        isinstance(target_type, DecimalType)
        and target_type.precision <= _DOUBLE_PRECISION_DIGITS
    ):
        return DoubleType()
    return StringType() if isinstance(target_type, TimestampNTZType) else target_type


def _cast_to_field_type(value: Column, field: StructField, raw_json: Column) -> Column:
    """Cast a parsed value to its field's type, reparsing `raw_json` only for ambiguous values."""
    variant = F.from_json(raw_json, StructType().add(field.name, VariantType()))[
        field.name
    ]
    is_quoted = F.schema_of_variant(variant) == "STRING"
    match field.dataType:
        case StringType():
            is_ambiguous = value.rlike(_JSON_PREFIX_PATTERN)
            return F.when(is_ambiguous, F.when(is_quoted, value)).otherwise(value)
        case TimestampNTZType():
            value = F.when(value.rlike(_LOCAL_TIMESTAMP_PATTERN), value)
        case DecimalType(precision=digits) if digits > _DOUBLE_PRECISION_DIGITS:
            value = F.when(~is_quoted, value)
    return value.try_cast(field.dataType)
