"""Store intermediate results in the cluster's shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealcast.session import temporary_settings
from dealcast.sources.filesystem import (
    create_temp_folder,
    temporary_folder,
    generate_unique_name,
)

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the current checkpoint folder, falling back to one in the shared warehouse.

    Also sets it as Spark's checkpoint folder if none is configured yet.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    folder = (
        folder
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/dealcast-checkpoints"
    )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


@cache
def _get_scratch_folder(spark: SparkSession, parent: str) -> str:
    return create_temp_folder(spark, parent, "dealcast-scratch")


def _get_current_folder(spark: SparkSession) -> str:
    return _SCOPE.get() or _get_scratch_folder(spark, get_shared_folder(spark))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is deleted when the :func:`scratch_scope` or application exits."""
    return f"{_get_current_folder(spark)}/{generate_unique_name(prefix)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch tables created within the context, including those from nested calls.

    This keeps streams and long-running sessions from filling shared storage. Write results before the context exits.
    """
    with temporary_folder(spark, _get_current_folder(spark), "scope") as folder:
        token = _SCOPE.set(folder)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage once and return a DataFrame that reads it back.

    Like a checkpoint, this truncates the lineage. Parquet also provides size statistics for join planning and lets
    downstream steps prune columns and skip row groups.
    """
    return _materialize(df, new_scratch_path(df.sparkSession, "table"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a :func:`materialize` variant for multi-step jobs that frees disk space as early as possible.

    Each step's shuffle files are deleted once its table is written, and the tables are deleted when the context exits.
    Use :func:`materialize` for results that must outlive the context.
    """
    parent = _get_current_folder(spark)
    with temporary_settings(spark, {_SHUFFLE_CLEANUP: "true"}), temporary_folder(
        spark, parent, "steps"
    ) as folder:
        yield lambda df: _materialize(df, f"{folder}/{generate_unique_name('table')}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage. Unlike :func:`materialize`, this preserves partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` on the executors and unpersist it when the context exits."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. to report fitted coefficients. Uses Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
