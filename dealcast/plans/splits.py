"""Jobs that deterministically split, sample or slice tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.concurrency import run_concurrently
from dealcast.operators.dedup import union_with_table_name
from dealcast.operators.ordering import slice_rows, with_ordinal
from dealcast.operators.splits import random_role, sample_by_key, time_folds
from dealcast.sources.tables import LABEL, RAW_TABLES, TIME_ORDER, Tables
from dealcast.sources.workspace import Workspace


def time_series_folds(
    spark: SparkSession, data_dir: str, *, folds: int = 4
) -> DataFrame:
    """Assign the labelled ads to expanding-window folds.

    Returns each ad's chronological ordinal, its test fold and the number of folds that train on it.
    """
    ads = Tables(spark, data_dir).read("ads_train").select("item_id", "activation_date")
    indexed_df, n_rows = with_ordinal(ads, TIME_ORDER)
    block = time_folds(n_rows, folds).block
    return indexed_df.withColumns(
        {"test_fold": F.when(block > 0, block - 1), "n_train_folds": folds - block}
    )


def random_split(
    spark: SparkSession, data_dir: str, *, holdout_share: float = 0.25, seed: int = 27
) -> DataFrame:
    """Randomly assign each labelled ad to the 'fit' or 'holdout' split."""
    role = random_role("item_id", holdout_share, seed).alias("role")
    return (
        Tables(spark, data_dir)
        .read("ads_train")
        .select("item_id", "user_id", "activation_date", LABEL, role)
    )


def sample_linked_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: float = 0.05,
    seed: int = 13,
) -> DataFrame:
    """Randomly sample ads, keeping all their rows in all six raw tables to preserve referential integrity.

    Writes the tables as ``sample_<table>`` and returns the row count per table and sampled ad.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)

    def write_sample(name: str) -> tuple[str, DataFrame]:
        sample = workspace.table(f"sample_{name}").replace(
            sample_by_key(tables.read(name), "item_id", share, seed)
        )
        return name, sample.select("item_id")

    samples = dict(run_concurrently(spark, write_sample, RAW_TABLES))
    return (
        union_with_table_name(samples)
        .groupBy("table_name", "item_id")
        .agg(F.count("*").alias("n_rows"))
    )


def slice_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: int | None = None,
    stop: int | None = None,
) -> DataFrame:
    """Return rows ``[start, stop)`` of the training periods in date order, and export them as ``period_slice``.

    By default the slice runs from 1/16 to 3/32 of the table.
    """
    periods = Tables(spark, data_dir).read("periods_train")
    n_rows = periods.count()
    start = n_rows // 16 if start is None else start
    stop = 3 * n_rows // 32 if stop is None else stop
    slice_df = slice_rows(
        periods, start, stop, ["date_from", "date_to", "activation_date", "item_id"]
    )
    Workspace(spark, output_dir).export_csv("period_slice", slice_df)
    return slice_df
