"""Publishing feature tables as CSV files for other tools."""

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealcast.concurrency import run_concurrently
from dealcast.plans import features, history, listings
from dealcast.sources.csv_files import read_csv
from dealcast.sources.scratch import create_small_table
from dealcast.sources.tables import SOURCES, filter_by_source
from dealcast.sources.workspace import Workspace

# What is summed of a value, by its type, to tell whether it came through. For numbers it is their absolute value.
_CHECKSUM_EXPRESSIONS = {"string": "length({})", "date": "unix_date({})"}


def _get_feature_table_builders(
    workspace: Workspace, data_dir: str
) -> dict[str, Callable[[], DataFrame]]:
    """What builds each table that can be exported. A job that serves two tables runs once."""
    spark, folder = workspace.spark, workspace.folder

    def one_source(build: Callable[[], DataFrame], source: str) -> DataFrame:
        return filter_by_source(build(), source).drop("source")

    def price_statistics() -> DataFrame:
        return features.category_prices(spark, data_dir).toDF(
            "category_name", "price_mean", "price_std"
        )

    builders = {
        "user_period_features": partial(
            history.user_period_features, spark, data_dir, write=False
        ),
        "clean_listings": partial(listings.clean_listings, spark, data_dir, folder),
        "price_statistics": price_statistics,
    }
    for job in (
        history.item_period_features,
        features.normalize_prices,
        features.text_features,
    ):
        both = cache(partial(job, spark, data_dir, folder))
        builders |= {
            f"{job.__name__}_{source}": partial(one_source, both, source)
            for source in SOURCES
        }
    return builders


def _compute_control_totals(
    spark: SparkSession, folder: str, schema: StructType
) -> list[tuple]:
    """Per column of the files in ``folder``: its name, and its numbers of rows and of nulls, and its total."""
    amounts = (
        _CHECKSUM_EXPRESSIONS.get(field.dataType.typeName(), "abs({})").format(
            field.name
        )
        for field in schema
    )
    cells = F.expr(f"array({', '.join(f'double({amount})' for amount in amounts)})")
    long = read_csv(spark, folder, schema).select(
        F.posexplode(cells).alias("place", "amount")
    )
    sums = (
        long.groupBy("place")
        .agg(F.count("*"), F.count_if(F.isnull("amount")), F.sum("amount"))
        .fillna(0)
    )
    figures = {place: rest for place, *rest in sums.collect()}
    return [
        (name, *figures.get(place, (0, 0, 0.0)))
        for place, name in enumerate(schema.names)
    ]


def export_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Export the history, cleaned-ad, price and text feature tables as CSV, and account for what the files hold.

    ``tables`` chooses among them. A rerun replaces each export. Returns, from the files as read back, the rows, nulls
    and total of every column: the sum of absolute numbers, of text lengths, or of days since 1970.
    """
    workspace = Workspace(spark, output_dir)
    builders = _get_feature_table_builders(workspace, data_dir)
    if unknown := set(tables or ()) - set(builders):
        raise ValueError(
            f"unknown tables {sorted(unknown)}; choose from {list(builders)}"
        )
    built = {
        name: build()
        for name, build in builders.items()
        if tables is None or name in tables
    }

    def export(name: str) -> list[tuple]:
        folder = workspace.export_csv(name, built[name])
        return [
            (name, *figures)
            for figures in _compute_control_totals(spark, folder, built[name].schema)
        ]

    rows = [row for rows in run_concurrently(spark, export, built) for row in rows]
    return create_small_table(
        spark,
        rows,
        "table_name string, column_name string, n_rows bigint, n_null bigint, total double",
    )
