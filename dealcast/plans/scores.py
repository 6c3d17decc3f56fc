"""Jobs that join, evaluate and ensemble the scores produced by external models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.features.model import DealModel, Featurizer
from dealcast.features.tabular import PlainNumbers
from dealcast.functions.numeric import clip, finite
from dealcast.learning.trees import Forest
from dealcast.operators import metrics
from dealcast.operators.blending import blend_scores, pivot_scores
from dealcast.operators.distributions import histogram
from dealcast.operators.joins import join_tables, materialize_if_needed
from dealcast.operators.scaling import minmax_scale
from dealcast.plans import predictions
from dealcast.sources.tables import AD_KEY, LABEL, Tables, filter_by_source
from dealcast.sources.workspace import Workspace

# Maps each external model to its score column.
SCORE_COLUMNS = {
    "periods": "periods_predicted",
    "activation_date": "activation_predicted",
    "tabular": "tabular_predicted",
    "nlp": "nlp_predicted",
}
BLEND_WEIGHTS = {"periods": 0.0, "activation_date": 0.0, "tabular": 5.0, "nlp": 0.0}
STACKING_FOREST = Forest(trees=20, depth=7, min_leaf=20, seed=45)
# Far below any real score, so that a tree split can isolate ads with a missing score.
MISSING_SCORE_SENTINEL = -1e9
# Labels and scores at or above this threshold count as a likely deal (the positive class).
LIKELY_DEAL_THRESHOLD = 0.5
COMPARISON_BINS = 50


def _read_ad_scores(tables: Tables, ads: DataFrame) -> DataFrame:
    """Read scores, deduplicate them by ad and model, then join them to ``ads``. Non-finite scores become null."""
    base_scores = (
        tables.read("base_scores")
        .groupBy("item_id", "model")
        .agg(F.max(finite(F.col(LABEL))).alias("score"))
    )
    return base_scores.join(ads, "item_id")


def _read_scores_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    labelled_scores = _read_ad_scores(
        tables, tables.read("ads_train").select("item_id", LABEL)
    )
    return labelled_scores.filter(F.isnotnull("score")).drop("item_id")


def join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every train and test ad with its label and a score column for each of the four models."""
    tables = Tables(spark, data_dir)
    scores = pivot_scores(
        tables.read("base_scores"), "item_id", "model", LABEL, SCORE_COLUMNS
    )
    ads = tables.ads().select(*AD_KEY, LABEL)
    return join_tables([ads, scores], "item_id").select(
        *ads.columns, *SCORE_COLUMNS.values()
    )


def rescale_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each model's test scores to [0, 1] in two ways: clipping and per-model min-max scaling."""
    tables = Tables(spark, data_dir)
    scores = materialize_if_needed(
        _read_ad_scores(tables, tables.read("ads_test").select("item_id"))
    )
    clipped_scores = scores.select(
        "model", "item_id", "score", clip(F.col("score")).alias("clipped")
    )
    return minmax_scale(clipped_scores, "model", "score", "rescaled")


def compare_score_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-model histograms of scores and true labels on shared bins, along with both means."""
    labelled_scores = materialize_if_needed(_read_scores_with_labels(spark, data_dir))
    count_filters = {
        "n_predicted": F.col("series") == "score",
        "n_true": F.col("series") == LABEL,
    }
    bins = histogram(
        labelled_scores.unpivot("model", ["score", LABEL], "series", "value"),
        ["model"],
        "value",
        COMPARISON_BINS,
        count_filters,
    )
    means = labelled_scores.groupBy("model").agg(
        F.avg("score").alias("mean_predicted"), F.avg(LABEL).alias("mean_true")
    )
    return bins.drop("bin_high").join(means, "model")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's squared and absolute error metrics and R-squared on the labelled ads it scored."""
    metrics_df = metrics.regression_metrics(
        materialize_if_needed(_read_scores_with_labels(spark, data_dir)),
        ["model"],
        F.col("score"),
        F.col(LABEL),
    )
    return metrics_df.withColumnRenamed("n_rows", "n_ads")


def classification_metrics(
    spark: SparkSession, data_dir: str, *, threshold: float = LIKELY_DEAL_THRESHOLD
) -> DataFrame:
    """Evaluate each model as a binary classifier of likely deals.

    Returns confusion matrix counts, accuracy, precision, recall, F1 and the adjusted Rand index.
    """
    labelled_scores = _read_scores_with_labels(spark, data_dir)
    metrics_df = metrics.classification_metrics(
        labelled_scores,
        ["model"],
        F.col("score") >= threshold,
        F.col(LABEL) >= threshold,
    )
    return metrics_df.drop(
        "precision_macro", "precision_weighted", "recall_macro", "recall_weighted"
    )


def ranking_metrics(
    spark: SparkSession, data_dir: str, *, threshold: float = LIKELY_DEAL_THRESHOLD
) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision, with likely deals as the positive class."""
    return metrics.ranking_metrics(
        _read_scores_with_labels(spark, data_dir),
        ["model"],
        F.col("score"),
        F.col(LABEL) >= threshold,
    )


def blend_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Mapping[str, float] = BLEND_WEIGHTS
) -> DataFrame:
    """Blend each test ad's available model scores into a weighted and an unweighted mean.

    The weighted mean is exported as ``blended_submission``, and its row count and minimum are reported.
    """
    workspace = Workspace(spark, output_dir)
    blended_scores = filter_by_source(join_predictions(spark, data_dir), "test").select(
        "item_id",
        blend_scores(
            {SCORE_COLUMNS[model]: weight for model, weight in weights.items()}
        ).alias(LABEL),
        blend_scores(dict.fromkeys(SCORE_COLUMNS.values(), 1.0)).alias("equal_blend"),
        sum(F.isnotnull(column).cast("int") for column in SCORE_COLUMNS.values()).alias(
            "n_scores"
        ),
    )
    saved_df = workspace.table("blended_scores").replace(blended_scores)
    predictions.write_predictions(workspace, "blended_submission", saved_df)
    n_rows, min_score = saved_df.agg(F.count("*"), F.min(LABEL)).first()
    workspace.report("blended_submission", n_rows=n_rows, minimum=min_score)
    return saved_df


def stack_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forest: Forest = STACKING_FOREST
) -> DataFrame:
    """Train and save a random forest on the four models' scores. The ``stack_models_test`` export is the submission."""
    workspace = Workspace(spark, output_dir)
    ads = materialize_if_needed(
        predictions.with_random_roles(
            join_predictions(spark, data_dir), 0.25, forest.seed
        )
    )
    featurizer = Featurizer(
        [PlainNumbers(list(SCORE_COLUMNS.values()), fill=MISSING_SCORE_SENTINEL)]
    )
    model = DealModel(
        featurizer,
        forest.fit(predictions.prepare_training_rows(featurizer.assemble(ads)), LABEL),
    )
    workspace.model("stack_models").publish(model.save)
    return predictions.publish_predictions(
        workspace, "stack_models", model.predict(ads)
    )
