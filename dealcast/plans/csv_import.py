"""Ingest external CSV files into typed tables and quarantine invalid records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealcast.operators.ordering import with_ordinal
from dealcast.sources import schemas
from dealcast.sources.csv_files import OK, read_delivery, read_header
from dealcast.sources.deliveries import DeliveryLog
from dealcast.sources.filesystem import list_files
from dealcast.sources.scratch import working_tables
from dealcast.sources.tables import Tables
from dealcast.sources.workspace import Workspace

_FREE_TEXT_COLUMNS = {"title", "description", "csv_text"}


class ImportResult(NamedTuple):
    """The valid rows, and the rejected records with their ``status``, ``fields``, ``place`` and parseable values."""

    rows: DataFrame
    rejected: DataFrame


def import_files(
    workspace: Workspace,
    name: str,
    csv_path: str,
    schema: StructType,
    required: Sequence[str] = (),
    sep: str = ",",
) -> ImportResult:
    """Incrementally load new CSV files under ``csv_path`` into the tables ``name`` and ``<name>_rejected``.

    See :func:`~dealcast.sources.csv_files.read_delivery` for parsing rules. Returns both tables in full. No file is
    loaded twice, even after an interrupted run, and the job fails if a file has changed since it was loaded.
    """
    spark = workspace.spark
    log = DeliveryLog(workspace.table(f"{name}_files"))
    valid_table = workspace.table(name)
    rejected_table = workspace.table(f"{name}_rejected")

    def load_latest_delivery() -> None:
        delivery_id = log.latest()
        if not rejected_table.has(tag := f"delivery {delivery_id}"):
            with working_tables(spark) as store:
                records = store(
                    read_delivery(
                        spark,
                        log.paths(name, since=delivery_id),
                        schema,
                        required,
                        sep=sep,
                    )
                )
                valid_table.append(
                    records.filter(F.col("status") == OK).select(schema.names), tag
                )
                rejected_table.append(records.filter(F.col("status") != OK), tag)

    def check_headers(files: Sequence[str]) -> None:
        read_delivery(spark, files, schema, required, sep=sep)

    if log.latest():
        load_latest_delivery()
    log.record(name, csv_path, must_stay=False, check=check_headers)
    load_latest_delivery()
    return ImportResult(valid_table.read(), rejected_table.read())


def import_csv_table(
    spark: SparkSession, name: str, csv_path: str, data_dir: str, sep: str = ","
) -> int:
    """Create the input table ``name``, which must not exist yet, from CSV files. Returns the rejected record count.

    Rejected records are written to the sibling table ``<name>_rejected``. If the schema has a ``line_no`` column and
    the files do not, lines are numbered in file name order.
    """
    tables = Tables(spark, data_dir)
    schema = schemas.TABLES[name]
    files = sorted(row.path for row in list_files(spark, csv_path).collect())
    needs_line_no = "line_no" in schema.names and not (
        files and "line_no" in read_header(spark, files[0], sep).columns
    )
    required = [
        column
        for column in schemas.REQUIRED_COLUMNS[name]
        if not (needs_line_no and column == "line_no")
    ]
    multi_line = not _FREE_TEXT_COLUMNS.isdisjoint(schema.names)
    with working_tables(spark) as store:
        records = store(
            read_delivery(
                spark, files, schema, required, sep=sep, multi_line=multi_line
            )
        )
        if needs_line_no:
            records, _ = with_ordinal(records.drop("line_no"), ["place"], "line_no")
        records.filter(F.col("status") == OK).select(schema.names).write.parquet(
            tables.path(name)
        )
        rejected = records.filter(F.col("status") != OK)
        rejected.write.parquet(tables.path(f"{name}_rejected"))
        return rejected.count()
