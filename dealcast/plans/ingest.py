"""Jobs that ingest data, export it to CSV or expose it for SQL queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.features.history import build_date_rules, fill_missing_activation_date
from dealcast.operators.validation import passes_all_rules
from dealcast.sources import schemas
from dealcast.sources.csv_files import read_csv
from dealcast.sources.csv_records import EMPTY, HEADER, parse_records
from dealcast.sources.scratch import cached
from dealcast.sources.tables import Tables
from dealcast.sources.workspace import Workspace

# Spark treats NaN as greater than any number, so the comparison alone would not filter it out.
EXPENSIVE_ADS_QUERY = """
SELECT item_id, region, category_name, price, item_seq_number, deal_probability
FROM labelled_ads
WHERE price > 10000 AND NOT isnan(price)
"""


def _read_feed(tables: Tables, feed: str) -> DataFrame:
    return tables.read("csv_records").filter(F.col("feed") == feed).drop("feed")


def _load_new_records(
    tables: Tables, workspace: Workspace, **records_by_table: DataFrame
) -> list[DataFrame]:
    """Insert new records, keyed by ``record_no``, into each named table and return the full tables."""
    fingerprint = tables.fingerprint("csv_records")
    for table_name, records in records_by_table.items():
        workspace.table(table_name).insert_missing(records, "record_no", fingerprint)
    return [workspace.table(table_name).read() for table_name in records_by_table]


def ingest_listing_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw ad records into the typed table ``ingested_ads`` and return it.

    Rejected records are written to ``quarantined_ads`` with their raw text and reason. The load is idempotent.
    """
    tables = Tables(spark, data_dir)
    rejection_reason = F.coalesce("problem", F.when(F.isnull("item_id"), "no item_id"))
    parsed = parse_records(
        _read_feed(tables, "ads"), "csv_text", schemas.AD
    ).withColumn("reason", rejection_reason)
    with cached(
        parsed.withColumn("csv_text", F.when(F.isnotnull("reason"), F.col("csv_text")))
    ) as records:
        accepted, _ = _load_new_records(
            tables,
            Workspace(spark, output_dir),
            ingested_ads=records.filter(F.isnull("reason")).select(
                "record_no", *schemas.AD.names
            ),
            quarantined_ads=records.filter(F.isnotnull("reason")).select(
                "record_no", "reason", "csv_text"
            ),
        )
    return accepted


def ingest_period_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, repair and validate raw period records, and return every record with its status.

    'ok' records are loaded into ``ingested_periods``. Records marked 'skipped' (empty or a header), 'malformed',
    'incomplete' or 'out_of_order' are written to ``quarantined_periods`` with their raw text. The load is idempotent.
    """
    tables = Tables(spark, data_dir)
    status = (
        F.when(F.col("problem").isin(EMPTY, HEADER), "skipped")
        .when(F.isnotnull("problem"), "malformed")
        .when(
            F.isnull("item_id") | F.isnull("date_from") | F.isnull("date_to"),
            "incomplete",
        )
        .when(passes_all_rules(build_date_rules(check_activation=True)), "ok")
        .otherwise("out_of_order")
    )
    parsed = fill_missing_activation_date(
        parse_records(_read_feed(tables, "periods"), "csv_text", schemas.PERIOD)
    )
    with cached(parsed.withColumn("status", status)) as records:
        accepted, rejected = _load_new_records(
            tables,
            Workspace(spark, output_dir),
            ingested_periods=records.filter(F.col("status") == "ok").select(
                "record_no", *schemas.PERIOD.names
            ),
            quarantined_periods=records.filter(F.col("status") != "ok").select(
                "record_no", "status", "csv_text"
            ),
        )
    accepted_with_status = accepted.select(
        "record_no", F.lit("ok").alias("status"), *schemas.PERIOD.names
    )
    return accepted_with_status.unionByName(
        rejected.drop("csv_text"), allowMissingColumns=True
    )


def listing_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled ads to CSV and read them back with their schema, as a downstream job would.

    Text is preserved, including line breaks. Only empty strings and NaN change: both are read back as null.
    """
    csv_dir = Workspace(spark, output_dir).export_csv(
        "labelled_ads", Tables(spark, data_dir).read("ads_train")
    )
    return read_csv(spark, csv_dir, schemas.TRAIN_AD)


def load_and_query_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    query: str = EXPENSIVE_ADS_QUERY
) -> DataFrame:
    """Run a SQL query against the ``labelled_ads`` table, loading the table first if it is missing or stale."""
    tables = Tables(spark, data_dir)
    ads_table = Workspace(spark, output_dir).table("labelled_ads")
    ads = ads_table.ensure(
        tables.fingerprint("ads_train"), lambda: tables.read("ads_train")
    )
    ads.createOrReplaceTempView("labelled_ads")
    return spark.sql(query)
