from datetime import date

import pytest

from dealcast.plans import features_sql, history_sql, listings_sql
from dealcast.plans.exports import export_feature_tables
from dealcast.sources.tables import SOURCES
from dealcast.sources.workspace import Workspace
from tests.compare import assert_rows, connect_duckdb

SPLIT_EXPORTS = {
    "item_period_features": history_sql.ITEM_PERIOD_FEATURES,
    "normalize_prices": features_sql.NORMALIZE_PRICES,
    "text_features": features_sql.TEXT_FEATURES,
}
EXPORTS = {
    "user_period_features": history_sql.USER_PERIOD_FEATURES,
    "clean_listings": listings_sql.CLEAN_LISTINGS,
    "price_statistics": f"FROM ({features_sql.CATEGORY_PRICES}) AS t(category_name, price_mean, price_std)",
    **{
        f"{name}_{source}": f"SELECT * EXCLUDE (source) FROM ({sql}) WHERE source = '{source}'"
        for name, sql in SPLIT_EXPORTS.items()
        for source in SOURCES
    },
}


def _magnitude(value) -> float:
    if isinstance(value, date):
        return (value - date(1970, 1, 1)).days
    return len(value) if isinstance(value, str) else abs(value)


def test_export_column_stats_match_reference_sql(spark, messy_data):
    expected = []
    with connect_duckdb(messy_data) as connection:
        for name, sql in EXPORTS.items():
            result = connection.sql(sql)
            for column, values in zip(
                result.columns, zip(*result.fetchall(), strict=True), strict=True
            ):
                non_empty_values = [
                    value for value in values if value not in (None, "")
                ]
                checksum = float(sum(map(_magnitude, non_empty_values)))
                expected.append(
                    (
                        name,
                        column,
                        len(values),
                        len(values) - len(non_empty_values),
                        checksum,
                    )
                )
    assert_rows(export_feature_tables(spark, messy_data), expected)


def test_rerun_overwrites_selected_export_even_with_empty_result(
    spark, messy_data, empty_data, tmp_path
):
    for data_dir in (messy_data, empty_data):
        stats_df = export_feature_tables(
            spark, data_dir, str(tmp_path), tables=["price_statistics"]
        )
    columns = ("category_name", "price_mean", "price_std")
    assert_rows(
        stats_df, [("price_statistics", column, 0, 0, 0.0) for column in columns]
    )
    assert not Workspace(spark, str(tmp_path)).export("clean_listings").exists()
    with pytest.raises(ValueError, match="nonsense"):
        export_feature_tables(spark, empty_data, tables=["nonsense"])
