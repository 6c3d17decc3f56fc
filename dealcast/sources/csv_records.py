"""Strict parsing of CSV records stored one per row.

``from_csv`` accepts stray quotes, loosely formatted dates and padded numbers. Lenient parsing is unsafe for a feed
that is stored permanently, so records are matched against the exact grammar instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from dealcast.functions.dates import parse_date

EMPTY = "empty"
HEADER = "header"
BAD_QUOTING = "bad quoting"
WRONG_FIELD_COUNT = "wrong number of fields"

# Field values that are parsed as null.
NULL_MARKERS = ("", "NA")

# Match a quoted or unquoted field and its comma, anchored to the end of the previous match.
# Possessive quantifiers avoid stack overflows on long fields.
_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+),'
_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_SCIENTIFIC = r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?\z"


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def convert_field(text: Column, dtype: DataType, exponents: bool = False) -> Column:
    """Cast ``text`` to ``dtype``, returning null for null markers and invalid values. ``exponents`` allows 1.5E10."""
    match dtype:
        case StringType():
            return F.when(~text.isin(*NULL_MARKERS), text)
        case DateType():
            return parse_date(text)
        case DoubleType():
            return F.when(
                text.rlike(_SCIENTIFIC if exponents else _DECIMAL), text.try_cast(dtype)
            )
        case IntegerType() | LongType():
            return F.when(text.rlike(_INTEGER), text.try_cast(dtype))
    raise TypeError(f"CSV fields cannot be parsed as {dtype.simpleString()}")


def parse_records(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse the record in ``column``, adding its typed fields and ``problem``: the rejection reason, or null."""
    text, raw_fields = F.col(column), F.col("_raw")
    text_cols = {field.name: F.col(f"_text_{field.name}") for field in schema}
    # The explode blocks predicate pushdown, which would make each downstream filter split the record again.
    fields = F.explode(
        F.array(F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD), 1))
    )
    parsed_df = (
        df.select("*", fields.alias("_raw"))
        .withColumns(
            {
                f"_text_{name}": _unquote(F.get(raw_fields, index))
                for index, name in enumerate(schema.names)
            }
        )
        .withColumns(
            {
                field.name: convert_field(text_cols[field.name], field.dataType)
                for field in schema
            }
        )
    )
    reject_reason = (
        F.when(text.isNull() | (text == ""), EMPTY)
        .when(F.array_join(raw_fields, ",") != text, BAD_QUOTING)
        .when(F.size(raw_fields) != len(schema), WRONG_FIELD_COUNT)
        .when(F.array(*text_cols.values()) == F.lit(schema.names), HEADER)
    )
    for name, text_col in text_cols.items():
        if schema[name].dataType != StringType():
            reject_reason = reject_reason.when(
                F.col(name).isNull() & ~text_col.isin(*NULL_MARKERS), f"bad {name}"
            )
    return parsed_df.select(*df.columns, *schema.names, reject_reason.alias("problem"))
