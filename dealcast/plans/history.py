"""Jobs that validate display periods and aggregate them into ad and seller history features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.concurrency import run_concurrently, run_steps_concurrently
from dealcast.features import history
from dealcast.features.listings import deduplicate_ads, get_item_owners
from dealcast.operators.dedup import find_rows_with_duplicate_keys, union_all
from dealcast.operators.joins import lookup_join, materialize_if_needed
from dealcast.operators.validation import check_rows, require_passed, require_unique
from dealcast.sources.tables import AD_TABLES, SOURCES, Tables
from dealcast.sources.workspace import Workspace


def read_seller_history(tables: Tables) -> DataFrame:
    """Compute the 27 history features per seller from the raw tables."""
    return history.aggregate_seller_history(
        tables.periods(), get_item_owners(tables.read_all(AD_TABLES))
    )


def user_period_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    write: bool = True,
) -> DataFrame:
    """Compute 27 features per seller covering time to publish, time online, relisting and calendar attributes.

    Overwrites ``user_period_features`` and quarantines periods that end before they start, or are missing either
    date, in ``rejected_periods``. Nothing is written when ``write=False``.
    """
    tables = Tables(spark, data_dir)
    features = read_seller_history(tables)
    if not write:
        return features
    workspace = Workspace(spark, output_dir)
    stored_features, _ = run_steps_concurrently(
        spark,
        lambda: workspace.table("user_period_features").replace(features),
        lambda: workspace.table("rejected_periods").replace(
            history.get_invalid_periods(tables.periods())
        ),
    )
    return stored_features


def item_period_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refresh: bool = False,
) -> DataFrame:
    """Compute 15 history features per ad, separately for each periods table.

    Periods that fail either date rule are written to ``rejected_periods_<source>``. Reuses
    ``item_period_features_<source>`` if its input files are unchanged, unless ``refresh`` is set.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)

    def build_features(source: str) -> DataFrame:
        periods = tables.read(f"periods_{source}")
        workspace.table(f"rejected_periods_{source}").replace(
            history.get_invalid_periods(periods, check_activation=True)
        )
        item_history = history.aggregate_item_history(
            history.get_valid_periods(periods, check_activation=True)
        )
        return item_history.select("item_id", *history.ITEM_FEATURES)

    def load_or_build_features(source: str) -> DataFrame:
        table = workspace.table(f"item_period_features_{source}")
        features = table.ensure(
            tables.fingerprint(f"periods_{source}"),
            partial(build_features, source),
            refresh,
        )
        require_unique(features, "item_id")
        return features.select(F.lit(source).alias("source"), "*")

    return union_all(run_concurrently(spark, load_or_build_features, SOURCES))


def validate_periods(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count the violations of each date rule per periods table. With ``strict``, any violation fails the job."""
    tables = Tables(spark, data_dir)
    rules = history.build_date_rules(check_activation=True)
    report = union_all(
        check_rows(
            history.fill_missing_activation_date(tables.read(f"periods_{source}")),
            rules,
        ).select(F.lit(source).alias("source"), "*")
        for source in SOURCES
    )
    if strict:
        require_passed(report)
    return report


def period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid periods with their days to publish, days online and calendar features."""
    return history.with_period_features(
        history.get_valid_periods(Tables(spark, data_dir).periods())
    )


def relisted_item_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw training periods for ads that were listed more than once."""
    return find_rows_with_duplicate_keys(
        Tables(spark, data_dir).read("periods_train"), "item_id"
    )


def listings_with_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join deduplicated ads to periods on item ID and activation date, adding a ``matched`` flag."""
    tables = Tables(spark, data_dir)
    join_keys = ["item_id", "activation_date"]
    ads = materialize_if_needed(
        deduplicate_ads(
            tables.read_all(AD_TABLES), ["user_id", "activation_date"]
        ).drop("table_name")
    )
    periods = tables.periods()
    # Avoid skew: a plain left join from ads would shuffle all periods of a frequently relisted ad to one task.
    matched = lookup_join(periods, ads, join_keys, "inner").withColumn(
        "matched", F.lit(True)
    )
    unmatched = ads.join(
        periods.select(join_keys).distinct(), join_keys, "left_anti"
    ).withColumn("matched", F.lit(False))
    return union_all([matched, unmatched]).select(
        *ads.columns, "date_from", "date_to", "matched"
    )


def sellers_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test ad counts for sellers whose history features need to be imputed."""
    tables = Tables(spark, data_dir)
    ad_counts = [
        F.count_if(F.col("source") == source).alias(f"n_{source}_ads")
        for source in SOURCES
    ]
    return (
        tables.ads()
        .groupBy("user_id")
        .agg(*ad_counts)
        .join(read_seller_history(tables), "user_id", "left_anti")
    )
