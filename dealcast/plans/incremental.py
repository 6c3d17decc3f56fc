"""Jobs that update stored tables incrementally, one delivery at a time.

Each delivery is applied atomically and at most once, so an interrupted job is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.features import history
from dealcast.features.listings import deduplicate_ads, get_item_owners
from dealcast.operators.dedup import union_all
from dealcast.operators.joins import lookup_join, materialize_if_needed
from dealcast.sources import schemas
from dealcast.sources.deliveries import DeliveryLog
from dealcast.sources.tables import AD_TABLES, SOURCES, Tables
from dealcast.sources.versions import KeyedTable, StoredTable
from dealcast.sources.workspace import Workspace


def merge_ads(target_table: StoredTable, name: str, batch: DataFrame, tag: str) -> None:
    """Deduplicate the batch, keeping the first row per ad, and insert ads not already in the target table."""
    target_table.insert_missing(
        deduplicate_ads({name: batch}, ["user_id", "category_name", "activation_date"]),
        "item_id",
        tag,
    )


def merge_listing_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the four ad tables sequentially into ``known_ads``, keeping the first row per ad."""
    tables = Tables(spark, data_dir)
    target_table = Workspace(spark, output_dir).table("known_ads")
    for name in AD_TABLES:
        merge_ads(target_table, name, tables.read(name), tables.fingerprint(name))
    return target_table.read()


def _read_logged_periods(delivery_log: DeliveryLog, since: int = 1) -> DataFrame:
    """Read the valid periods from delivery ``since`` onwards, adding a ``source`` column."""
    reader = delivery_log.table.spark.read.schema(schemas.PERIOD)
    periods = (
        reader.parquet(*delivery_log.paths(source, since)).withColumn(
            "source", F.lit(source)
        )
        for source in SOURCES
    )
    return history.get_valid_periods(union_all(periods))


def _build_seller_features(periods: DataFrame, item_owners: DataFrame) -> DataFrame:
    """Compute the 27 features per seller in ``item_owners``, plus ``in_train`` and ``in_test`` period source flags."""
    seller_periods = materialize_if_needed(
        lookup_join(periods, item_owners, "item_id", "inner")
    )
    source_flags = seller_periods.groupBy("user_id").agg(
        *(F.max(F.col("source") == name).alias(f"in_{name}") for name in SOURCES)
    )
    return history.average_per_seller(
        history.aggregate_item_history(seller_periods, ["item_id", "user_id"])
    ).join(source_flags, "user_id")


def _update_seller_history(
    tables: Tables, delivery_log: DeliveryLog, history_table: KeyedTable
) -> None:
    """Upsert the sellers affected by the latest delivery, or do a full rebuild if anything else has changed.

    Periods can arrive out of order, so each affected seller is recomputed from all of their periods.
    """
    latest_delivery = delivery_log.latest()
    ads_fingerprint = tables.fingerprint(*AD_TABLES)
    previous_tag, current_tag = (
        f"delivery {number} with ads {ads_fingerprint}"
        for number in (latest_delivery - 1, latest_delivery)
    )
    stored_tags = history_table.latest().tags[-1:]
    if stored_tags == [current_tag]:
        return
    item_owners = materialize_if_needed(get_item_owners(tables.read_all(AD_TABLES)))
    if stored_tags == [previous_tag]:
        changed_items = (
            _read_logged_periods(delivery_log, since=latest_delivery)
            .select("item_id")
            .distinct()
        )
        affected_sellers = (
            item_owners.join(changed_items, "item_id").select("user_id").distinct()
        )
        affected_seller_items = lookup_join(
            item_owners, affected_sellers, "user_id", "left_semi"
        )
        history_table.upsert(
            _build_seller_features(
                _read_logged_periods(delivery_log), affected_seller_items
            ),
            current_tag,
        )
    else:
        history_table.replace(
            _build_seller_features(_read_logged_periods(delivery_log), item_owners),
            current_tag,
        )


def refresh_user_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``user_history`` from the training periods, then apply the test periods as an incremental update.

    Reruns pick up files added to either table, and the result always matches a full rebuild. Fails if a processed
    file has since been modified or deleted. Returns each seller's listing totals and a ``change_type`` describing
    the effect of the test periods: 'inserted', 'updated' or 'untouched'.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    delivery_log = DeliveryLog(workspace.table("period_files"))
    history_table = workspace.keyed_table("user_history", ["user_id"])
    for source in SOURCES:
        delivery_log.record(source, tables.path(f"periods_{source}"), must_stay=True)
        _update_seller_history(tables, delivery_log, history_table)
    change_type = (
        F.when(~F.col("in_train"), "inserted")
        .when(F.col("in_test"), "updated")
        .otherwise("untouched")
    )
    summary_columns = (
        "nitems",
        "nlisted",
        "days_online",
        "last_days_online",
        "sum_days_online",
        "mean_days_online",
    )
    return history_table.read().select(
        "user_id", *summary_columns, change_type.alias("change_type")
    )
