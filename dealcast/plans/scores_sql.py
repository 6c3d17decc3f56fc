"""DuckDB SQL equivalents of the jobs that process external model scores."""

from dealcast.plans.shared_sql import TRAIN_AND_TEST_ADS, bin_index_sql

_SCORES = """(
    SELECT DISTINCT item_id, model, CASE WHEN isfinite(deal_probability) THEN deal_probability END AS score
    FROM base_scores
)"""

_SCORES_WITH_LABELS = f"""(
    SELECT item_id, model, score, deal_probability AS label FROM {_SCORES} JOIN ads_train USING (item_id)
    WHERE score IS NOT NULL
)"""


def _clip_sql(value: str) -> str:
    return f"CASE WHEN {value} < 0 THEN 0 WHEN {value} > 1 THEN 1 ELSE {value} END"


JOIN_PREDICTIONS = f"""
SELECT source, a.item_id, deal_probability, p.score AS periods_predicted, d.score AS activation_predicted,
    t.score AS tabular_predicted, n.score AS nlp_predicted
FROM {TRAIN_AND_TEST_ADS} a
LEFT JOIN {_SCORES} p ON p.item_id = a.item_id AND p.model = 'periods'
LEFT JOIN {_SCORES} d ON d.item_id = a.item_id AND d.model = 'activation_date'
LEFT JOIN {_SCORES} t ON t.item_id = a.item_id AND t.model = 'tabular'
LEFT JOIN {_SCORES} n ON n.item_id = a.item_id AND n.model = 'nlp'
"""

RESCALE_PREDICTIONS = f"""
SELECT model, item_id, score, {_clip_sql("score")} AS clipped,
    (score - min(score) OVER own) / nullif(max(score) OVER own - min(score) OVER own, 0) AS rescaled
FROM {_SCORES} JOIN ads_test USING (item_id) WINDOW own AS (PARTITION BY model)
"""

BLEND_PREDICTIONS = f"""
SELECT item_id, {_clip_sql("tabular_predicted")} AS deal_probability, {_clip_sql("list_avg(scores)")} AS equal_blend,
    list_count(scores)::INT AS n_scores
FROM (
    SELECT *, [periods_predicted, activation_predicted, tabular_predicted, nlp_predicted] AS scores
    FROM ({JOIN_PREDICTIONS}) WHERE source = 'test'
)
"""

COMPARE_SCORE_DISTRIBUTIONS = f"""
WITH axes AS (
    SELECT model, min(least(score, label)) AS lowest, max(greatest(score, label)) AS highest,
        lowest - 0.5 * (lowest = highest)::INT AS lo, highest + 0.5 * (lowest = highest)::INT AS hi
    FROM {_SCORES_WITH_LABELS} GROUP BY model
)
SELECT model, bin, lo + bin * (hi - lo) / 50 AS bin_low,
    count(*) FILTER ({bin_index_sql("score", "lo", "hi", 50)} = bin) AS n_predicted,
    count(*) FILTER ({bin_index_sql("label", "lo", "hi", 50)} = bin) AS n_true,
    avg(score) AS mean_predicted, avg(label) AS mean_true
FROM (SELECT *, unnest(range(50))::INT AS bin FROM axes) JOIN {_SCORES_WITH_LABELS} USING (model) GROUP BY ALL
"""

REGRESSION_METRICS = f"""
SELECT model, count(*) AS n_ads, avg(pow(score - label, 2)) AS mse, sqrt(mse) AS rmse, avg(abs(score - label)) AS mae,
    median(abs(score - label)) AS median_ae, CASE WHEN count(DISTINCT label) > 1 THEN 1 - mse / var_pop(label) END AS r2
FROM {_SCORES_WITH_LABELS} GROUP BY model
"""

CLASSIFICATION_METRICS = f"""
WITH counts AS (
    SELECT model, count(*) FILTER (score >= 0.5 AND label >= 0.5) AS tp,
        count(*) FILTER (score >= 0.5 AND label < 0.5) AS fp,
        count(*) FILTER (score < 0.5 AND label >= 0.5) AS fn, count(*) FILTER (score < 0.5 AND label < 0.5) AS tn,
        count(*) AS n
    FROM {_SCORES_WITH_LABELS} GROUP BY model
),
parts AS (
    SELECT *, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_yes,
        coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) AS f1_no,
        list_sum([c * (c - 1) / 2 FOR c IN [tp, fp, fn, tn]]) AS cell_pairs,
        list_sum([c * (c - 1) / 2 FOR c IN [tp + fn, fp + tn]]) AS true_pairs,
        list_sum([c * (c - 1) / 2 FOR c IN [tp + fp, fn + tn]]) AS predicted_pairs,
        true_pairs * predicted_pairs / nullif(n * (n - 1) / 2, 0) AS by_chance
    FROM counts
)
SELECT model, tp, fp, fn, tn, (tp + tn) / n AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_positive, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_positive,
    f1_yes AS f1_positive, (f1_yes + f1_no) / 2 AS f1_macro,
    (f1_yes * (tp + fn) + f1_no * (tn + fp)) / n AS f1_weighted,
    list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
    coalesce((cell_pairs - by_chance) / nullif((true_pairs + predicted_pairs) / 2 - by_chance, 0), 1) AS adjusted_rand
FROM parts
"""

RANKING_METRICS = f"""
WITH ranked AS (
    SELECT model, label >= 0.5 AS positive,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
        avg((label >= 0.5)::INT) OVER (PARTITION BY model ORDER BY score DESC) AS share_positive
    FROM {_SCORES_WITH_LABELS} WINDOW rising AS (PARTITION BY model ORDER BY score)
)
SELECT model, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
    (sum(mean_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS roc_auc,
    avg(share_positive) FILTER (positive) AS average_precision
FROM ranked GROUP BY model
"""
