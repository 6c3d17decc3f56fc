"""DuckDB SQL equivalent of the search leaderboard job."""

SEARCH_LEADERBOARD = """
WITH trials AS (
    SELECT DISTINCT *, split_part(candidate, '(', 1) AS family,
        CASE WHEN scoring IN ('mean_squared_error', 'mean_absolute_error', 'median_absolute_error')
            THEN cv_score ELSE -cv_score END AS loss
    FROM search_trials WHERE isfinite(cv_score)
),
best AS (
    SELECT *, count(*) OVER (PARTITION BY search_id, scoring, family) AS n_trials FROM trials
    QUALIFY row_number() OVER (PARTITION BY search_id, scoring, family ORDER BY loss, candidate) = 1
)
SELECT search_id, scoring, family,
    row_number() OVER (PARTITION BY search_id, scoring ORDER BY loss, family)::INT AS rank,
    n_trials, candidate, cv_score
FROM best
"""
