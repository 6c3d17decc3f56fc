"""Helpers to read a table as a stream and run a streaming query over all available input."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.sources import schemas
from dealcast.sources.filesystem import is_folder, list_files
from dealcast.sources.scratch import scratch_scope
from dealcast.sources.tables import Tables
from dealcast.sources.versions import KeyedTable, StoredTable
from dealcast.sources.workspace import Workspace

Prepare = Callable[[DataFrame], DataFrame]

BACKLOG_BATCHES = 3
# Caps the micro-batch size, which limits the work lost when a job is interrupted.
MAX_FILES_PER_BATCH = 2000


def _stage_source_files(
    tables: Tables, name: str, workspace: Workspace, n_files: int
) -> str:
    """Split a single-file table into staged files and return their folder. A resumed stream reuses the same files."""
    landing = workspace.landing(name)
    fingerprint = tables.fingerprint(name)
    if not landing.exists():
        source_df = tables.read(name)
        landing.publish(
            source_df.write.option(
                "maxRecordsPerFile", math.ceil(source_df.count() / n_files)
            ).parquet,
            fingerprint,
        )
    elif not landing.has(fingerprint):
        raise ValueError(
            f"{tables.path(name)} has changed since it was streamed into {workspace.folder}"
        )
    return landing.location()


def read_stream(
    tables: Tables, name: str, workspace: Workspace, batches: int = BACKLOG_BATCHES
) -> DataFrame:
    """Read a table as a stream with its declared schema. Existing data arrives in about ``batches`` micro-batches.

    A folder is streamed in place, so files added later are picked up by the next run. Spark cannot stream a single
    file, so a single-file table is first staged, once, as a folder of several files.
    """
    spark = tables.spark
    path = (
        tables.path(name)
        if is_folder(spark, tables.path(name))
        else _stage_source_files(tables, name, workspace, batches)
    )
    files_per_batch = min(
        max(math.ceil(list_files(spark, path).count() / batches), 1),
        MAX_FILES_PER_BATCH,
    )
    return (
        spark.readStream.schema(schemas.TABLES[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _run_to_completion(
    stream_df: DataFrame,
    table: StoredTable,
    prepare: Callable[[DataFrame, str], DataFrame],
) -> None:
    write = table.upsert if isinstance(table, KeyedTable) else table.append

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch {batch_id}"
        if table.has(tag):
            # Already committed, but the batch must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(table.spark):
                write(prepare(batch_df, tag), tag)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{table.path}/_stream").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_stream(
    stream_df: DataFrame,
    table: StoredTable,
    prepare: Prepare = lambda batch_df: batch_df,
) -> None:
    """Apply ``prepare`` to each available micro-batch of new or updated rows and write the result to ``table``.

    Keyed tables are upserted; other tables are appended to. Progress and state are checkpointed in the table's folder.
    On restart Spark replays the unfinished batch; writes are idempotent per batch, giving exactly-once semantics.
    """
    _run_to_completion(stream_df, table, lambda batch_df, _: prepare(batch_df))


def write_stream_deduplicated(
    stream_df: DataFrame,
    key: str,
    state_table: StoredTable,
    table: StoredTable,
    prepare: Prepare,
) -> None:
    """Like :func:`write_stream`, but deduplicate identical rows by ``key``, passing only the first to ``prepare``.

    ``state_table`` stores each distinct row with the batch it first arrived in, so a replay yields the same new rows.
    """

    def deduplicate_batch(batch_df: DataFrame, tag: str) -> DataFrame:
        state_table.insert_missing(
            batch_df.distinct().withColumn("_batch", F.lit(tag)), key, tag
        )
        return prepare(state_table.read().filter(F.col("_batch") == tag).drop("_batch"))

    _run_to_completion(stream_df, table, deduplicate_batch)
