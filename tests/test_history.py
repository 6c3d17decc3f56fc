import shutil
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from dealcast.features.history import SELLER_FEATURES, aggregate_seller_history
from dealcast.features.history_scores import PCA_SCORE_COLUMNS
from dealcast.operators.validation import DataQualityError
from dealcast.plans import (
    exploration,
    features,
    history,
    history_sql,
    incremental,
    incremental_sql,
)
from dealcast.sources import schemas
from dealcast.sources.deliveries import DeliveryChangedError
from dealcast.sources.tables import Tables
from dealcast.sources.versions import KeyedTable
from dealcast.sources.workspace import Workspace
from tests import market
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    to_pandas,
    get_physical_plan,
    query_to_pandas,
)
from tests.faults import SimulatedCrash, crash_at_call


def test_seller_history_matches_worked_example(spark):
    periods = [
        ("a", date(2017, 3, 7), date(2017, 3, 8), date(2017, 3, 12)),
        ("a", None, date(2017, 3, 20), date(2017, 3, 30)),
        ("b", date(2017, 2, 20), date(2017, 2, 21), date(2017, 2, 23)),
        ("c", date(2017, 3, 15), date(2017, 3, 15), date(2017, 3, 15)),
        ("z", date(2017, 3, 1), date(2017, 3, 2), date(2017, 3, 3)),
    ]
    owners_df = spark.createDataFrame(
        [("a", "u1"), ("b", "u1"), ("c", "u2"), ("d", "u3")],
        "item_id string, user_id string",
    )
    sellers = to_pandas(
        aggregate_seller_history(
            spark.createDataFrame(periods, schemas.PERIOD), owners_df
        )
    ).sort_values("user_id")
    expected = {
        "user_id": ["u1", "u2"],
        "nitems": [2, 1],
        "nlisted": [1.5, 1],
        "days_online": [3, 0],
        "sum_days_online": [8, 0],
        "mean_days_online": [4.5, 0],
        "last_days_online": [6, 0],
        "mean_days_to_publish": [0.75, 0],
        "median_date_to_wday": [3.75, 2],
        "median_date_to_isholiday": [0.5, 0],
        "start_date_isholiday": [0.5, 0],
    }
    assert sellers[list(expected)].to_dict("list") == expected


def test_seller_features_use_three_shuffles_and_prune_text_columns(
    spark, tiny_data, as_if_large, tmp_path
):
    plan = get_physical_plan(
        history.user_period_features(spark, tiny_data, str(tmp_path), write=False)
    )
    assert plan.count("Exchange hashpartitioning") == 3
    assert "description" not in plan
    assert not list(tmp_path.iterdir())


def test_rerun_overwrites_seller_table_and_quarantines_invalid_periods(
    spark, messy_data, tmp_path
):
    for _ in range(2):
        history.user_period_features(spark, messy_data, str(tmp_path))
    workspace = Workspace(spark, str(tmp_path))
    assert_matches_sql(
        workspace.table("user_period_features").read(),
        messy_data,
        history_sql.USER_PERIOD_FEATURES,
    )
    n_invalid = (
        Tables(spark, messy_data).periods().count()
        - history.period_features(spark, messy_data).count()
    )
    assert workspace.table("rejected_periods").read().count() == n_invalid > 0


def test_item_features_are_reused_until_refreshed_or_stale(spark, tmp_path):
    tables = market.generate_messy_tables()
    output_dir = str(tmp_path / "out")
    data_dir = market.write_tables(tmp_path / "in", tables)
    feature_table = Workspace(spark, output_dir).table("item_period_features_train")

    def run_and_get_version(**options) -> int:
        history.item_period_features(spark, data_dir, output_dir, **options)
        return feature_table.latest().version

    assert [
        run_and_get_version(),
        run_and_get_version(),
        run_and_get_version(refresh=True),
    ] == [1, 1, 2]
    market.write_tables(
        tmp_path / "in", tables | {"periods_train": tables["periods_train"][:9]}
    )
    assert run_and_get_version() == 3


def test_strict_validation_raises_only_on_failed_checks(spark, messy_data, empty_data):
    assert history.validate_periods(spark, empty_data, strict=True).count() == 4
    with pytest.raises(DataQualityError, match="ends_after_start"):
        history.validate_periods(spark, messy_data, strict=True)


def test_interrupted_merge_resumes_from_next_batch(spark, messy_data, tmp_path):
    with crash_at_call(incremental, "merge_ads", 3), pytest.raises(SimulatedCrash):
        incremental.merge_listing_batches(spark, messy_data, str(tmp_path))
    for _ in range(2):
        merged_df = incremental.merge_listing_batches(spark, messy_data, str(tmp_path))
    assert_matches_sql(merged_df, messy_data, incremental_sql.MERGE_LISTING_BATCHES)
    assert Workspace(spark, str(tmp_path)).table("known_ads").latest().version == 4


def test_resumed_refresh_matches_full_rebuild(spark, messy_data, tmp_path):
    table = Workspace(spark, str(tmp_path)).keyed_table("user_history", ["user_id"])
    with crash_at_call(KeyedTable, "upsert", 1), pytest.raises(SimulatedCrash):
        incremental.refresh_user_history(spark, messy_data, str(tmp_path))
    assert_rows(table.read().select("in_train", "in_test").distinct(), [(True, False)])
    for _ in range(2):
        incremental.refresh_user_history(spark, messy_data, str(tmp_path))
    assert_matches_sql(
        table.read().select("user_id", *SELLER_FEATURES),
        messy_data,
        history_sql.USER_PERIOD_FEATURES,
    )
    assert table.latest().version == 2


def test_refresh_processes_new_files_once_and_rejects_modified_files(
    spark, messy_data, tmp_path
):
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    shutil.copytree(
        messy_data, data_dir, ignore=shutil.ignore_patterns("periods_test.parquet")
    )
    (periods_dir := data_dir / "periods_test.parquet").mkdir()
    periods, ads = (
        pq.read_table(f"{messy_data}/{name}.parquet")
        for name in ("periods_test", "ads_test_active")
    )
    pq.write_table(ads[:50], data_dir / "ads_test_active.parquet")
    pq.write_table(periods[:100], periods_dir / "1.parquet")
    incremental.refresh_user_history(spark, str(data_dir), output_dir)

    pq.write_table(ads, data_dir / "ads_test_active.parquet")
    pq.write_table(periods[100:], periods_dir / "2.parquet")
    versions = set()
    for _ in range(2):
        sellers_df = incremental.refresh_user_history(spark, str(data_dir), output_dir)
        assert_matches_sql(sellers_df, messy_data, incremental_sql.REFRESH_USER_HISTORY)
        versions.add(
            Workspace(spark, output_dir).table("user_history").latest().version
        )
    assert len(versions) == 1

    pq.write_table(periods[:99], periods_dir / "1.parquet")
    with pytest.raises(DeliveryChangedError, match="1.parquet"):
        incremental.refresh_user_history(spark, str(data_dir), output_dir)


@pytest.mark.parametrize("data", ["small_data", "messy_data"])
def test_pca_scores_match_numpy_eigendecomposition(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sellers = (
        query_to_pandas(data_dir, history_sql.USER_PERIOD_FEATURES)
        .set_index("user_id")
        .filter(regex="^(?!.*yday)")
    )
    loadings = np.linalg.eigh(sellers.cov()).eigenvectors[:, :-5:-1]
    loadings *= np.sign(loadings[np.abs(loadings).argmax(axis=0), range(4)])
    scores = to_pandas(features.history_pca_scores(spark, data_dir)).set_index(
        "user_id"
    )
    assert sellers.shape == (len(scores), 21)
    np.testing.assert_allclose(
        scores.loc[sellers.index], (sellers - sellers.mean()) @ loadings, atol=1e-7
    )


def test_empty_history_returns_no_pca_scores(spark, empty_data):
    assert features.history_pca_scores(spark, empty_data).count() == 0


def test_score_percentiles_match_brute_force(spark, messy_data):
    first_ad_sql = "SELECT user_id, arg_min(deal_probability, (activation_date, item_id)) AS y FROM ads_train GROUP BY 1"
    sellers = to_pandas(features.history_pca_scores(spark, messy_data)).merge(
        query_to_pandas(messy_data, first_ad_sql)
    )
    expected = []
    for component, name in enumerate(PCA_SCORE_COLUMNS, start=1):
        edges = np.interp(
            np.arange(1, 100) * (len(sellers) - 1) / 100,
            range(len(sellers)),
            np.sort(sellers[name]),
        )
        for bucket, group in sellers.groupby(np.searchsorted(edges, sellers[name])):
            expected.append(
                (
                    component,
                    int(bucket),
                    len(group),
                    float(group[name].mean()),
                    float(group.y.mean()),
                )
            )
    assert_rows(exploration.target_by_history_percentile(spark, messy_data), expected)
