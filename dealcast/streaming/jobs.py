"""Streaming jobs. Each processes all available input and returns its output table; rerun it to resume or catch up.

No job sets a watermark, because rows can arrive months late and none may be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.concurrency import run_steps_concurrently
from dealcast.features import history
from dealcast.features.model import DealModel, Featurizer
from dealcast.features.prices import get_market_prices
from dealcast.features.tabular import fit_tabular
from dealcast.functions.numeric import clip, finite
from dealcast.learning.training import FEATURES, PREDICTION, checkpoint_training_rows
from dealcast.learning.trees import Forest, SparseForest
from dealcast.operators.columns import alias_columns
from dealcast.operators.summaries import merge_summaries, summarize
from dealcast.sources.tables import LABEL, Tables
from dealcast.sources.workspace import Workspace
from dealcast.streaming.feeds import (
    write_stream,
    write_stream_deduplicated,
    read_stream,
)

SCORING_FOREST = SparseForest(
    trees=40, depth=10, min_leaf=20, feature_share=0.2, seed=27
)


def stream_item_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each ad's listing totals in ``item_totals`` from the stream of training periods.

    Periods that end before they start, or lack either date, go to ``rejected_stream_periods``.
    """
    workspace = Workspace(spark, output_dir)
    periods_df = read_stream(Tables(spark, data_dir), "periods_train", workspace)
    totals_df = (
        history.get_valid_periods(periods_df)
        .groupBy("item_id")
        .agg(*alias_columns(history.item_totals()))
    )
    output_table = workspace.keyed_table("item_totals", ["item_id"])
    rejected_table = workspace.table("rejected_stream_periods")
    run_steps_concurrently(
        spark,
        lambda: write_stream(totals_df, output_table),
        lambda: write_stream(history.get_invalid_periods(periods_df), rejected_table),
    )
    return output_table.read()


def stream_category_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update ad counts and price statistics per day and category in ``daily_category_prices``.

    Redelivered lines are deduplicated within and across batches by storing every distinct line in ``counted_lines``.
    """
    workspace = Workspace(spark, output_dir)
    key = ["activation_date", "category_name"]
    ads_df = read_stream(Tables(spark, data_dir), "ads_train_active", workspace).dropna(
        subset=key
    )
    output_table = workspace.keyed_table("daily_category_prices", key)

    def compute_updated_summaries(new_lines_df: DataFrame) -> DataFrame:
        summaries_df = summarize(new_lines_df, key, "price")
        return (
            merge_summaries(summaries_df, output_table.read(), key)
            if output_table.exists()
            else summaries_df
        )

    lines_df = ads_df.select("line_no", *key, finite(F.col("price")).alias("price"))
    write_stream_deduplicated(
        lines_df,
        "line_no",
        workspace.table("counted_lines"),
        output_table,
        compute_updated_summaries,
    )
    column_mapping = {
        "n_rows": "n_ads",
        "n": "n_prices",
        "mean": "price_mean",
        "std": "price_std",
    }
    return (
        output_table.read()
        .select(*key, *column_mapping)
        .withColumnsRenamed(column_mapping)
    )


def stream_score_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forest: Forest = SCORING_FOREST,
    retrain: bool = False,
) -> DataFrame:
    """Score the stream of test ads and append each ad's deal probability to ``scored_ads``.

    Scoring uses the saved ``stream_scorer`` model, which is first trained on all labelled ads if it does not exist.
    Nothing is fitted on the stream, so an ad's score does not depend on its batch. If the training tables or
    ``forest`` have changed since training, the job fails unless ``retrain`` allows a new model to score later ads.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    model_folder = workspace.model("stream_scorer")
    output_table = workspace.table("scored_ads")
    tag = f"{tables.fingerprint('ads_train', 'ads_train_active')} {forest}"
    if not model_folder.has(tag):
        if model_folder.exists() and not retrain:
            raise ValueError(
                f"{model_folder.path} was trained on other tables or settings; pass retrain=True to replace it"
            )
        train_df = tables.read("ads_train")
        featurizer = Featurizer(fit_tabular(train_df, get_market_prices(tables)))
        features_df = checkpoint_training_rows(
            featurizer.assemble(train_df).select("item_id", FEATURES, LABEL), "item_id"
        )
        model_folder.publish(
            DealModel(featurizer, forest.fit(features_df, LABEL)).save, tag
        )
    model = DealModel.load(spark, model_folder.location())

    def score_batch(ads_df: DataFrame) -> DataFrame:
        return model.predict(ads_df).select(
            "item_id", "norm_price_log", clip(F.col(PREDICTION)).alias(LABEL)
        )

    write_stream(read_stream(tables, "ads_test", workspace), output_table, score_batch)
    return output_table.read()
