"""Check that batch scoring avoids shuffling ad text and evaluates each model once."""

import re

import pytest

from dealcast.learning.trees import Forest
from dealcast.plans import scoring
from dealcast.sources.tables import Tables
from dealcast.sources.versions import StoredTable
from tests.compare import assert_rows

BASE_MODELS = dict.fromkeys(("history", "text"), Forest(trees=2, depth=3))


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of each DataFrame written through ``StoredTable.replace``."""
    captured_plans = []
    original_replace = StoredTable.replace

    def capture_plan_and_replace(table, df, *args, **kwargs):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "replace", capture_plan_and_replace)
    return captured_plans


def test_scores_first_row_per_ad_without_shuffling_text(
    spark, messy_data, tmp_path, plans, as_if_large
):
    scored_df = scoring.score_with_saved_models(
        spark, messy_data, str(tmp_path), base_models=BASE_MODELS
    )
    post_shuffle_plan = plans[-1].split("Exchange hashpartitioning(user_id")[0]
    assert "title#" not in post_shuffle_plan
    assert not re.search(r"min_by\(struct\(user_id|LeftSemi|Filter .*UDF", plans[-1])

    active_df = Tables(spark, messy_data).read("ads_test_active")
    first_rows_df = active_df.join(
        active_df.groupBy("item_id").min("line_no").toDF("item_id", "line_no"),
        ["item_id", "line_no"],
    )
    assert first_rows_df.count() < active_df.count()
    expected_df = scoring.score_ads(
        f"{tmp_path}/models/submission", first_rows_df.distinct()
    ).drop("source")
    assert_rows(
        scored_df.filter("source = 'test_active'").drop("source"),
        expected_df.toDF(*scored_df.columns[1:]),
    )
