"""Categorical encoding. Levels are stored in a DataFrame to support columns of arbitrarily high cardinality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.operators.columns import stack_rows
from dealcast.operators.joins import lookup_join, map_labels
from dealcast.operators.ordering import rank_within, sort_rows


def unpivot_labels(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns into ``column_name`` and ``label`` rows, dropping null labels."""
    long_df = stack_rows(
        df,
        [{"column_name": F.lit(column), "label": F.col(column)} for column in columns],
        id_columns,
    )
    return long_df.filter(F.col("label").isNotNull())


def value_counts(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` per group, column and label, with a ``rank`` by descending count, then ascending label."""
    counts = (
        unpivot_labels(df, columns, groups)
        .groupBy(*groups, "column_name", "label")
        .agg(F.count("*").alias("n_rows"))
    )
    return rank_within(counts, [*groups, "column_name"], [F.desc("n_rows"), "label"])


def filter_top_groups(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return all rows in the ``k`` largest groups, breaking ties by ascending key."""
    group_sizes = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    top_keys = sort_rows(group_sizes, [F.desc("count"), key]).limit(k).select(key)
    return lookup_join(df, top_keys, key, "left_semi").select(df.columns)


def fit_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a ``column_name, label, code`` lookup table, indexing each column's sorted distinct labels from 0."""
    return rank_within(
        unpivot_labels(df, columns).distinct(),
        ["column_name"],
        ["label"],
        "code",
        start=0,
    )


def count_levels(levels: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the number of levels for each column."""
    counts = dict(
        levels.filter(F.col("column_name").isin(*columns))
        .groupBy("column_name")
        .count()
        .collect()
    )
    return {column: counts.get(column, 0) for column in columns}


def label_encode(
    df: DataFrame,
    levels: DataFrame,
    outputs: Mapping[str, str],
    unknown: int | None = -1,
) -> DataFrame:
    """Add a label-encoded column for each input-to-output pair in ``outputs``. Null or unseen labels get ``unknown``."""
    for column, output in outputs.items():
        df = map_labels(
            df,
            column,
            levels.filter(F.col("column_name") == column).select("label", "code"),
            output,
        )
    return df if unknown is None else df.fillna(unknown, list(outputs.values()))


def one_hot(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each column with one-hot ``<column>_<label>`` columns. Null and unlisted labels encode as all zeros.

    Levels derived from data have unbounded cardinality; use :func:`to_sparse_entries` or :func:`label_encode` for those.
    """
    indicators, used_names = [], set()
    for column, labels in levels.items():
        for index, label in enumerate(labels):
            name = f"{column}_{label}"
            # Avoid name collisions: labels are case-sensitive, but Spark column names are not.
            while name.lower() in used_names:
                name = f"{name}_{index}"
            used_names.add(name.lower())
            indicators.append(F.col(column).eqNullSafe(label).cast("int").alias(name))
    return df.select(*df.drop(*levels).columns, *indicators)


def to_sparse_entries(
    df: DataFrame,
    id_columns: Sequence[str],
    numeric: Sequence[str],
    categorical: Sequence[str],
    levels: DataFrame,
) -> DataFrame:
    """Return the non-zero entries of a feature matrix: numeric columns, then a one-hot block per categorical column.

    Each entry is a row of ``feature_index``, ``feature`` and ``feature_value``. The layout comes from ``levels`` rather
    than the data, so feature indices are consistent across all DataFrames encoded with it.
    """
    encoded = label_encode(
        df, levels, {column: f"_{column}" for column in categorical}, unknown=None
    )
    entries = [
        (F.lit(index), F.lit(column), F.col(column))
        for index, column in enumerate(numeric)
    ]
    offset = len(numeric)
    for column, n_levels in count_levels(levels, categorical).items():
        entries.append(
            (
                F.col(f"_{column}") + offset,
                F.concat(F.lit(f"{column}_"), column),
                F.lit(1),
            )
        )
        offset += n_levels
    rows = [
        {
            "feature_index": index.cast("int"),
            "feature": name,
            "feature_value": value.cast("double"),
        }
        for index, name, value in entries
    ]
    return stack_rows(encoded, rows, id_columns).filter(
        F.col("feature_index").isNotNull() & (F.col("feature_value") != 0)
    )
