"""Tests for the persisted outputs, reports and input validation of the feature and scoring jobs."""

import pandas as pd
import pytest

from dealcast.features.model import Featurizer
from dealcast.operators.encoding import label_encode
from dealcast.plans import features, features_sql, listings, scores, searches
from dealcast.sources.csv_files import read_csv
from dealcast.sources.tables import Tables
from dealcast.sources.workspace import Workspace
from tests.compare import assert_matches_sql, assert_rows, to_pandas


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path))


def test_clean_listings_reports_remaining_null_percentages(
    spark, messy_data, workspace
):
    cleaned = to_pandas(listings.clean_listings(spark, messy_data, workspace.folder))
    null_percentages = workspace.read_report("clean_listings")["percent_null"]
    assert null_percentages == pytest.approx((100 * cleaned.isna().mean()).to_dict())


def test_strict_translation_raises_on_unknown_label(spark, messy_data):
    with pytest.raises(KeyError, match="no entry for region ''"):
        listings.translate_labels(spark, messy_data, strict=True)


def test_price_statistics_are_persisted(spark, messy_data, workspace):
    features.normalize_prices(spark, messy_data, workspace.folder)
    assert_matches_sql(
        workspace.table("category_prices").read(),
        messy_data,
        features_sql.CATEGORY_PRICES,
    )


def test_saved_featurizer_reproduces_tabular_features(spark, messy_data, workspace):
    features_df = features.tabular_features(spark, messy_data, workspace.folder)
    featurizer = Featurizer.load(spark, workspace.model("tabular_features").location())
    assert_rows(
        featurizer.transform(Tables(spark, messy_data).ads()).select(
            features_df.columns
        ),
        features_df,
    )


def test_saved_label_levels_encode_new_data(spark, messy_data, workspace):
    features.label_encode_listings(spark, messy_data, workspace.folder)
    new_df = spark.createDataFrame(
        [("Shop",), ("Company",), ("Robot",), (None,)], "user_type string"
    )
    encoded_df = label_encode(
        new_df, workspace.table("label_levels").read(), {"user_type": "code"}
    )
    assert_rows(encoded_df, [("Company", 0), ("Shop", 2), ("Robot", -1), (None, -1)])


def test_one_hot_columns_match_pandas_dummies_aligned_to_train(spark, messy_data):
    ads = to_pandas(Tables(spark, messy_data).ads()).set_index(["source", "item_id"])[
        ["user_type", "parent_category_name"]
    ]
    expected = pd.get_dummies(ads, dtype=int).reindex(
        columns=pd.get_dummies(ads.loc["train"]).columns
    )
    train_levels = {
        column: sorted(ads.loc["train"][column].dropna().unique()) for column in ads
    }
    result = to_pandas(
        features.one_hot_listings(spark, messy_data, flat=train_levels)
    ).set_index(["source", "item_id"])
    slot_columns = ["category_name_slot", "region_slot", "city_slot"]
    pd.testing.assert_frame_equal(
        result.drop(columns=slot_columns).sort_index(), expected.sort_index()
    )


def test_blend_accepts_weights_and_exports_submission(spark, messy_data, workspace):
    weights = dict.fromkeys(scores.SCORE_COLUMNS, 2.0)
    blended_df = scores.blend_predictions(
        spark, messy_data, workspace.folder, weights=weights
    )
    exported_df = read_csv(
        spark,
        workspace.export("blended_submission").location(),
        "item_id string, deal_probability double",
    )
    assert_rows(exported_df, blended_df.select("item_id", "equal_blend"))
    assert workspace.read_report("blended_submission") == {"n_rows": 45, "minimum": 0.0}


def test_leaderboard_warns_on_unknown_metrics(spark, messy_data):
    with pytest.warns(UserWarning, match="house_gain"):
        searches.search_leaderboard(spark, messy_data)
