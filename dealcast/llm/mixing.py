"""Mix sources to target weights using weighted fair queueing and only built-in SQL functions.

Each source is a queue of its documents in shuffled order, repeated once per epoch. A copy's virtual finish time is
the cumulative queue size up to and including that copy, divided by the source's target. Ordering by finish time
interleaves the queues in the target proportions, and the mix ends when the total budget is exhausted.

All running totals are range-partitioned, so no single task has to process a large source or a long list of sources.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.llm.tables import columns, deduplicate_by_key
from dealcast.operators.joins import lookup_join
from dealcast.operators.ordering import running_totals, with_ordinal
from dealcast.sources.scratch import materialize, working_tables

_SCHEDULE_SORT_KEYS = ("finish", "doc_id", "epoch")


class Mix(NamedTuple):
    """Per-document statistics and the per-copy schedule of a source mix.

    ``documents`` has ``doc_id, source, size, source_size, target, copies, taken`` for every document, sampled or not.
    ``schedule`` has ``doc_id, epoch, size, finish, offset`` for each sampled copy; ``offset`` is its position in the
    mix, in the same unit as ``size``.
    """

    documents: DataFrame
    schedule: DataFrame


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def _source_join_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("queue")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight`` rows, cycling through ``pattern`` over the sources in code point order, nulls last."""
    indexed_sources, _ = with_ordinal(docs.select("source").distinct(), ["source"])
    weight = F.get(
        F.lit([float(weight) for weight in pattern]),
        (F.col("ordinal") % len(pattern)).cast("int"),
    )
    return indexed_sources.select("source", weight.alias("weight"))


def allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column that allocates the budget by ``weight``, capped at ``source_size * max_epochs``.

    Uses water-filling: redistributing the excess until no source exceeds its cap converges to one level per unit of
    weight. With sources in saturation order, this is the maximum level the rest get when all earlier ones are capped.
    """
    weight = F.col("weight")
    limit = F.col("source_size") * float(max_epochs)
    cumulative = running_totals(
        sources.filter(weight > 0),
        [],
        [limit / weight],
        {"limit": limit, "share": weight},
    )
    level = F.try_divide(
        budget - F.col("limit_before"), F.col("share_total") - F.col("share_before")
    )
    return sources.withColumn(
        "target",
        F.least(limit, weight * (cumulative.agg(F.max(level)).first()[0] or 0.0)),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Mix ``docs`` (``doc_id, source, text``) by ``weights`` (``source, weight``) to ``budget_share`` of their size.

    Documents are sampled at most ``max_epochs`` times and never truncated, so each source ends within one document of
    its target. ``size`` defaults to the word count. The result depends on ``seed`` but not on partitioning; ties in
    finish time are broken by ``doc_id``.

    A null source is treated as its own source, sources without a positive weight are not sampled, and null text has
    size 0. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the maximum
    text. Other columns are ignored, and empty input produces an empty mix.
    """
    size = F.coalesce(word_count("text") if size is None else size, F.lit(0)).cast(
        "long"
    )
    with working_tables(docs.sparkSession) as store:
        doc_sizes = store(
            deduplicate_by_key(docs, "doc_id", "text").select(
                "doc_id", "source", size.alias("size"), _source_join_key()
            )
        )
        sources = store(
            doc_sizes.groupBy("queue")
            .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
            .join(
                weights.groupBy(_source_join_key()).agg(
                    F.max("weight").cast("double").alias("weight")
                ),
                "queue",
                "left",
            )
            .withColumn("weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)))
        )
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        targets = allocate_source_targets(sources, budget, max_epochs)

        random_order = [F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
        queued_docs = running_totals(
            doc_sizes, ["queue"], random_order, {"queue": F.col("size")}
        )
        queued_docs = materialize(
            lookup_join(queued_docs, targets, "queue", frequency="documents")
        )
        schedule = materialize(_build_schedule(queued_docs, budget, max_epochs))

    docs_with_counts = queued_docs.join(
        schedule.groupBy("doc_id").count(), "doc_id", "left"
    )
    copies = F.coalesce("count", F.lit(0))
    usage_cols = [
        copies.cast("int").alias("copies"),
        (copies * F.col("size")).alias("taken"),
    ]
    return Mix(
        docs_with_counts.select(
            "doc_id", "source", "size", "source_size", "target", *usage_cols
        ),
        schedule,
    )


def _build_schedule(
    queued_docs: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Schedule the copies that start within their source's target by finish time, until the budget is exhausted."""
    start = F.col("epoch") * F.col("source_size") + F.col("queue_before")
    copies = queued_docs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    eligible = copies.filter(
        (start < F.col("target")) | (start + F.col("size") == F.col("target"))
    )
    finish_time = F.coalesce(F.try_divide(start + F.col("size"), "target"), F.lit(0.0))
    candidates = eligible.filter(F.col("weight") > 0).select(
        "doc_id", "epoch", "size", finish_time.alias("finish")
    )
    ordered = running_totals(
        candidates, [], _SCHEDULE_SORT_KEYS, {"mix": F.col("size")}
    )
    within_budget = (F.col("mix_before") < budget) | (F.col("size") == 0)
    return ordered.filter(within_budget).select(
        *candidates.columns, F.col("mix_before").alias("offset")
    )


def apply_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Deduplicate ``docs`` by ``doc_id``, then repeat and order the rows by the mix schedule, keeping all columns.

    Each partition, and therefore each output file, is a contiguous range of the mix with the target source proportions.
    """
    rows = deduplicate_by_key(docs, "doc_id", "text").select(
        "doc_id", F.struct(*columns(docs.columns)).alias("row")
    )
    return (
        rows.join(mix.schedule.select(*_SCHEDULE_SORT_KEYS), "doc_id")
        .orderBy(*_SCHEDULE_SORT_KEYS)
        .select("row.*")
    )
