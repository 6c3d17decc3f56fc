"""Join helpers that handle data skew."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.operators.columns import as_column_names
from dealcast.sources.scratch import materialize

# Keys with at least this fraction of the rows are salted; adaptive query execution handles milder skew.
HOT_KEY_SHARE = 0.005

_MAX_HOT_KEYS = round(1 / HOT_KEY_SHARE)
_SKETCH_SIZE = 8 * _MAX_HOT_KEYS
_LOOKUP_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether all the stored data behind ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    File sizes are facts, unlike the planner's guesses at what is left after an aggregation or a filter.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    leaves = _get_optimized_plan(df).collectLeaves()
    return (
        sum(
            int(leaves.apply(index).stats().sizeInBytes())
            for index in range(leaves.size())
        )
        <= threshold
    )


def _is_scan(df: DataFrame) -> bool:
    plan = _get_optimized_plan(df)
    return (plan.child() if plan.nodeName() == "Project" else plan).children().isEmpty()


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get accurate size statistics, unless it is already broadcastable or a plain scan."""
    return df if fits_broadcast(df) or _is_scan(df) else materialize(df)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    frequency: str | None = None,
) -> DataFrame:
    """Join a fact table (many rows per key) to a lookup table (one or a few rows per key).

    A small lookup is broadcast to avoid shuffling ``facts``. Otherwise a shuffle join is used, with hot keys
    salted across tasks. Detecting hot keys requires an extra pass over ``facts``, unless ``frequency`` names
    a lookup column that holds each key's frequency.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"how must be one of {_LOOKUP_JOIN_TYPES}, not {how!r}")
    keys = as_column_names(on)
    lookup = materialize_if_needed(lookup)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    # Join key types must match so that both sides produce the same hash.
    lookup = lookup.withColumns(
        {key: F.col(key).try_cast(facts.schema[key].dataType) for key in keys}
    )
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        _get_hot_keys_from_lookup(lookup, key_hash, frequency)
        if frequency
        else _estimate_hot_keys(facts, key_hash)
    )
    return (
        _salted_join(facts, lookup, keys, how, hot_keys)
        if hot_keys
        else facts.join(lookup, keys, how)
    )


def _estimate_hot_keys(facts: DataFrame, key_hash: Column) -> dict[int, float]:
    """Map each hot key's hash to its fraction of the rows, estimated with a frequent-items sketch."""
    top_k = F.expr(f"approx_top_k(key, {_MAX_HOT_KEYS}, {_SKETCH_SIZE})")
    candidates, total = (
        facts.select(key_hash.alias("key")).agg(top_k, F.count("*")).first()
    )
    return {
        key: count / total
        for key, count in candidates
        if count >= HOT_KEY_SHARE * total
    }


def _get_hot_keys_from_lookup(
    lookup: DataFrame, key_hash: Column, frequency: str
) -> dict[int, float]:
    total = lookup.agg(F.sum(frequency)).first()[0]
    if not total:
        return {}
    hot_keys_df = lookup.filter(F.col(frequency) >= HOT_KEY_SHARE * total)
    return {
        key: count / total
        for key, count in hot_keys_df.select(key_hash, frequency).collect()
    }


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: dict[int, float],
) -> DataFrame:
    """Salt hot keys into buckets of half an average partition, replicate their lookup rows per salt, and join."""
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    map_entries = ", ".join(
        f"{key}L, {math.ceil(2 * share * n_partitions)}"
        for key, share in hot_keys.items()
    )
    n_salts = F.coalesce(
        F.try_element_at(F.expr(f"map({map_entries})"), F.xxhash64(*keys)), F.lit(1)
    )
    # Salting by input partition ID spreads even identical rows and is deterministic across task retries.
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_tables(
    tables: Sequence[DataFrame], key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join tables that each have one row per ``key``. All joins reuse the same partitioning.

    Conflicting column names get the suffix ``_x`` on the left and ``_y`` on the right.
    """
    keys = as_column_names(key)

    def join_pair(left: DataFrame, right: DataFrame) -> DataFrame:
        shared_columns = (set(left.columns) & set(right.columns)) - set(keys)
        left = left.withColumnsRenamed({name: f"{name}_x" for name in shared_columns})
        return left.join(
            right.withColumnsRenamed({name: f"{name}_y" for name in shared_columns}),
            keys,
            how,
        )

    return reduce(join_pair, tables)


def map_labels(
    df: DataFrame,
    column: str,
    mapping_df: DataFrame,
    output_column: str,
    strict: bool = False,
) -> DataFrame:
    """Add ``output_column`` by looking up ``column`` in a (label, replacement) table. Unmatched labels map to null.

    With ``strict``, an unmatched non-null label raises a ``KeyError`` that includes the label.
    """
    mapped_df = lookup_join(df, mapping_df.toDF(column, output_column), column).select(
        *df.columns, output_column
    )
    if strict:
        unmatched_label = (
            mapped_df.filter(F.col(output_column).isNull())
            .agg(F.min(column))
            .first()[0]
        )
        if unmatched_label is not None:
            raise KeyError(f"no entry for {column} {unmatched_label!r}")
    return mapped_df
