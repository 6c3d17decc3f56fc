from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from dealcast.features.model import DealModel
from dealcast.learning.trees import SparseForest
from dealcast.plans import features_sql
from dealcast.sources.tables import Tables
from dealcast.sources.versions import KeyedTable, StoredTable
from dealcast.sources.workspace import Workspace
from dealcast.streaming import jobs, jobs_sql
from tests.compare import assert_matches_sql, assert_rows
from tests.faults import crash_at_call


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.stream_item_periods, jobs_sql.STREAM_ITEM_PERIODS),
        (jobs.stream_category_prices, jobs_sql.STREAM_CATEGORY_PRICES),
    ],
    ids=["periods", "prices"],
)
def test_restarted_stream_applies_rows_exactly_once(
    spark, messy_data, tmp_path, job, sql, after_commit
):
    with crash_at_call(KeyedTable, "upsert", 2, after=after_commit), pytest.raises(
        StreamingQueryException, match="stopped for"
    ):
        job(spark, messy_data, str(tmp_path))
    assert_matches_sql(job(spark, messy_data, str(tmp_path)), messy_data, sql)


def test_deduplicates_rows_across_micro_batches(
    spark, messy_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "read_stream", partial(jobs.read_stream, batches=11))
    prices = jobs.stream_category_prices(spark, messy_data, str(tmp_path))
    assert_matches_sql(prices, messy_data, jobs_sql.STREAM_CATEGORY_PRICES)
    assert (
        len(Workspace(spark, str(tmp_path)).table("counted_lines").latest().parts) == 4
    )


def test_new_source_files_are_ingested_on_next_run(spark, messy_data, tmp_path):
    periods = Tables(spark, messy_data).read("periods_train")
    output_dir = str(tmp_path / "out")
    is_recent = (periods.date_from > "2017-02-01").eqNullSafe(True)
    for batch_filter in (is_recent, ~is_recent):
        periods.filter(batch_filter).repartition(2).write.mode("append").parquet(
            f"{tmp_path}/periods_train.parquet"
        )
        totals = jobs.stream_item_periods(spark, str(tmp_path), output_dir)
    assert_matches_sql(totals, messy_data, jobs_sql.STREAM_ITEM_PERIODS)
    n_rejected = (
        Workspace(spark, output_dir).table("rejected_stream_periods").read().count()
    )
    assert n_rejected + totals.groupBy().sum("nlisted").first()[0] == periods.count()


def test_streaming_scores_match_batch_scores_after_restart(spark, messy_data, tmp_path):
    forest = SparseForest(trees=5, depth=4, min_leaf=5)
    with crash_at_call(StoredTable, "append", 2, after=True), pytest.raises(
        StreamingQueryException, match="stopped for"
    ):
        jobs.stream_score_listings(spark, messy_data, str(tmp_path), forest=forest)
    scored = jobs.stream_score_listings(spark, messy_data, str(tmp_path), forest=forest)

    model = DealModel.load(
        spark, Workspace(spark, str(tmp_path)).model("stream_scorer").location()
    )
    assert_rows(
        scored,
        model.predict(Tables(spark, messy_data).read("ads_test")).select(
            "item_id", "norm_price_log", "prediction"
        ),
    )
    prices_sql = f"SELECT item_id, norm_price_log FROM ({features_sql.TABULAR_FEATURES}) WHERE source = 'test'"
    assert_matches_sql(scored.drop("deal_probability"), messy_data, prices_sql)
    with pytest.raises(ValueError, match="other tables or settings"):
        jobs.stream_score_listings(spark, messy_data, str(tmp_path))
