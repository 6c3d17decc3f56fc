"""CSV I/O that preserves free text: quotes are escaped by doubling, and backslashes are treated literally."""

import codecs
import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dealcast.concurrency import run_concurrently
from dealcast.sources.csv_records import NULL_MARKERS, convert_field
from dealcast.sources.filesystem import read_first_bytes, list_files

OK = "ok"
MALFORMED = "malformed"
INCOMPLETE = "incomplete"

# Multiline CSV files are not splittable and are each read by a single task, so cap the file size.
MAX_ROWS_PER_FILE = 500_000

_HEADER_BYTES = 1 << 16
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Header(NamedTuple):
    """Column names and line separator detected from a file's first line."""

    columns: tuple[str, ...]
    line_sep: str


def read_header(spark: SparkSession, file: str, sep: str = ",") -> Header:
    """Read a file's column names and detect its line separator."""
    num_bytes = _HEADER_BYTES
    while (
        b"\n" not in (head := read_first_bytes(spark, file, num_bytes))
        and len(head) == num_bytes
    ):
        num_bytes *= 2
    line = head.removeprefix(codecs.BOM_UTF8).partition(b"\n")[0].decode()
    return Header(
        tuple(next(csv.reader([line], delimiter=sep))),
        "\r\n" if line.endswith("\r") else "\n",
    )


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write CSV files with headers to a new folder. Nulls, NaNs and empty strings are written as empty fields."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    writer = df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_cols}
    ).write
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE).csv(
        path, sep=sep, emptyValue="", lineSep="\n"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    columns: Sequence[str] | None = None,
    sep: str = ",",
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with headers, failing fast on a malformed value or a header that does not match ``schema``.

    Without ``schema`` the types are inferred, at the cost of an extra pass. ``columns`` limits parsing to those
    columns. All files must use the same line separator as the first file's header. Pass ``multi_line=False`` for
    files without line breaks in fields so that Spark can split them across tasks.
    """
    first_file = list_files(spark, path).select("path").first()
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        sep=sep,
        lineSep=(
            read_header(spark, first_file.path, sep).line_sep if first_file else "\n"
        ),
        multiLine=multi_line,
        mode="FAILFAST",
    )
    return df.select(*columns) if columns else df


def read_delivery(
    spark: SparkSession,
    files: Sequence[str],
    schema: StructType,
    required: Sequence[str] = (),
    *,
    sep: str = ",",
    multi_line: bool = True,
) -> DataFrame:
    """Read external CSV files with varying line separators and column order, flagging bad records instead of failing.

    Columns are matched by each file's header: unknown columns are dropped and missing ones are null, but a missing
    ``required`` column raises ``ValueError``. Fields that are empty or exactly NA are null. In addition to the schema
    columns, each record has a ``status``, its raw string ``fields``, and ``place``, a sort key for file and line order.
    A record is malformed if it has an unparseable value or the wrong field count, or else incomplete if a required
    value is null. Materialize the result before pruning columns: Spark only detects a wrong field count when it
    parses all fields.
    """
    files_by_header = defaultdict(list)
    for file, header in zip(
        files,
        run_concurrently(spark, lambda file: read_header(spark, file, sep), files),
    ):
        if missing_cols := [name for name in required if name not in header.columns]:
            raise ValueError(f"{file} lacks the required columns {missing_cols}")
        files_by_header[header].append(file)
    file_groups = files_by_header or {Header(tuple(schema.names), "\n"): []}
    reader = spark.read.options(
        **_CSV_OPTIONS,
        sep=sep,
        multiLine=multi_line,
        columnNameOfCorruptRecord="_misshapen",
    )
    dfs = []
    for header, paths in file_groups.items():
        field_names = [f"_field_{index}" for index in range(len(header.columns))]
        string_schema = StructType(
            [StructField(name, StringType()) for name in (*field_names, "_misshapen")]
        )
        raw_df = reader.csv(paths, schema=string_schema, lineSep=header.line_sep)
        dfs.append(
            _validate_records(
                raw_df.withColumn("fields", F.array(*field_names)),
                header,
                schema,
                required,
            )
        )
    return reduce(DataFrame.union, dfs)


def _validate_records(
    raw_df: DataFrame, header: Header, schema: StructType, required: Sequence[str]
) -> DataFrame:
    typed_cols = []
    is_malformed = F.col("_misshapen").isNotNull()
    is_incomplete = F.lit(False)
    for field in schema:
        in_header = field.name in header.columns
        raw_value = (
            F.col("fields")[header.columns.index(field.name)]
            if in_header
            else F.lit(None).cast("string")
        )
        value = convert_field(raw_value, field.dataType, exponents=True)
        typed_cols.append(value.alias(field.name))
        if field.dataType != StringType():
            is_malformed |= value.isNull() & ~raw_value.isin(*NULL_MARKERS)
        if field.name in required:
            is_incomplete |= value.isNull()
    status = (
        F.when(is_malformed, MALFORMED).when(is_incomplete, INCOMPLETE).otherwise(OK)
    )
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    return raw_df.select(
        *typed_cols, status.alias("status"), "fields", sort_key.alias("place")
    )
