"""Exact evaluation metrics, computed for any number of models at once. Inputs must not be null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.functions.aggregates import mean_squared_error, r_squared
from dealcast.operators.columns import alias_columns
from dealcast.operators.dedup import union_all
from dealcast.operators.ordering import running_totals
from dealcast.operators.quantiles import group_median


def mean_errors(
    df: DataFrame, groups: Sequence[str], prediction: Column, label: Column
) -> DataFrame:
    """Compute ``n_rows``, ``mse``, ``rmse``, ``mae`` and ``r2`` per group in a single pass."""
    mse = mean_squared_error(prediction, label)
    return df.groupBy(*groups).agg(
        F.count("*").alias("n_rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(prediction - label)).alias("mae"),
        r_squared(prediction, label).alias("r2"),
    )


def median_error(
    df: DataFrame, groups: Sequence[str], prediction: Column, label: Column
) -> DataFrame:
    """Compute the exact median absolute error per group as ``median_ae``."""
    return group_median(
        df.select(*groups, F.abs(prediction - label).alias("_error")),
        groups,
        "_error",
        "median_ae",
    )


def regression_metrics(
    df: DataFrame, groups: Sequence[str], prediction: Column, label: Column
) -> DataFrame:
    """Combine :func:`mean_errors` and :func:`median_error` into one row per group."""
    metrics_df = union_all(
        metric_fn(df, groups, prediction, label)
        for metric_fn in (mean_errors, median_error)
    )
    metric_names = ("n_rows", "mse", "rmse", "mae", "median_ae", "r2")
    return metrics_df.groupBy(*groups).agg(
        *(F.max(name).alias(name) for name in metric_names)
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _class_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": _safe_divide(tp, tp + fp),
        "recall": _safe_divide(tp, tp + fn),
        "f1": _safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def _adjusted_rand(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Compute the adjusted Rand index from counts of row pairs that share a true or predicted class."""
    both = sum(count * (count - 1) / 2 for count in (tp, fp, fn, tn))
    only_true = tp * fn + fp * tn
    only_predicted = tp * fp + fn * tn
    neither = tp * tn + fp * fn
    denominator = (both + only_true) * (only_true + neither) + (
        both + only_predicted
    ) * (only_predicted + neither)
    return F.coalesce(
        F.try_divide(2 * (both * neither - only_true * only_predicted), denominator),
        F.lit(1.0),
    )


def classification_metrics(
    df: DataFrame, groups: Sequence[str], predicted: Column, actual: Column
) -> DataFrame:
    """Compute the confusion matrix and derived metrics per group from two boolean columns.

    Precision, recall and F1 have ``_positive``, ``_macro`` and ``_weighted`` variants, and are 0 where undefined.
    Their micro averages all equal ``accuracy``.
    """
    cells = {
        "tp": predicted & actual,
        "fp": predicted & ~actual,
        "fn": ~predicted & actual,
        "tn": ~predicted & ~actual,
    }
    counts = df.groupBy(*groups).agg(
        *(F.count_if(condition).alias(name) for name, condition in cells.items())
    )
    tp, fp, fn, tn = (F.col(name).cast("double") for name in cells)
    n_positive, n_negative = tp + fn, tn + fp
    positive_scores = _class_scores(tp, fp, fn)
    negative_scores = _class_scores(tn, fn, fp)

    scores = {"accuracy": _safe_divide(tp + tn, n_positive + n_negative)}
    for name in positive_scores:
        weighted_sum = (
            positive_scores[name] * n_positive + negative_scores[name] * n_negative
        )
        scores[f"{name}_positive"] = positive_scores[name]
        scores[f"{name}_macro"] = (positive_scores[name] + negative_scores[name]) / 2
        scores[f"{name}_weighted"] = _safe_divide(weighted_sum, n_positive + n_negative)
    n_classes = F.signum(n_positive) + F.signum(n_negative)
    scores["balanced_accuracy"] = _safe_divide(
        positive_scores["recall"] + negative_scores["recall"], n_classes
    )
    scores["adjusted_rand"] = _adjusted_rand(tp, fp, fn, tn)
    return counts.select("*", *alias_columns(scores))


def ranking_metrics(
    df: DataFrame, groups: Sequence[str], score: Column, actual: Column
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative``, and exact ``roc_auc`` and ``average_precision`` per group.

    Running totals over distinct scores count the rows ranked below each score, avoiding binning and pairwise joins.
    """
    score_counts = df.groupBy(*groups, score.alias("_score")).agg(
        F.count_if(actual).alias("pos"), F.count_if(~actual).alias("neg")
    )
    pos, neg = F.col("pos"), F.col("neg")
    ranked_df = running_totals(
        score_counts, groups, ["_score"], {"pos": pos, "neg": neg}
    )
    tp = F.col("pos_total") - F.col("pos_before")
    fp = F.col("neg_total") - F.col("neg_before")
    u_statistic = F.sum(pos * (F.col("neg_before") + neg / 2))
    precision_sum = F.sum(pos * (tp / (tp + fp)))
    return ranked_df.groupBy(*groups).agg(
        F.sum(pos).alias("n_positive"),
        F.sum(neg).alias("n_negative"),
        F.try_divide(u_statistic, F.sum(pos).cast("double") * F.sum(neg)).alias(
            "roc_auc"
        ),
        F.try_divide(precision_sum, F.sum(pos)).alias("average_precision"),
    )
