"""Compute connected components from an edge list."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.llm.arrays import find_component_roots
from dealcast.llm.batches import rebatch_by_group
from dealcast.operators.joins import lookup_join
from dealcast.sources.scratch import Store

EDGE_SCHEMA = "doc_id long, root long"


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to a spanning forest that links each non-root id to the smallest id in its component."""
    ids, nodes = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = ids[find_component_roots(len(ids), nodes[: len(left)], nodes[len(left) :])]
    return pa.record_batch({"doc_id": ids[ids != roots], "root": roots[ids != roots]})


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_group(batches, "doc_id"):
        yield build_star_edges(edges["doc_id"].to_numpy(), edges["root"].to_numpy())


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every id is either a leaf with a single edge or appears only as a root."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("doc_id", "root")).alias("is_root", "id")
    )
    node_stats_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("links"), F.min("is_root").alias("always_root")
    )
    return node_stats_df.filter(
        (F.col("links") > 1) & (F.col("always_root") == 0)
    ).isEmpty()


def connected_components(edges_df: DataFrame, store: Store) -> DataFrame:
    """Map each linked ``doc_id`` to its ``root``, the smallest id in its component. Roots get no row of their own.

    Each row of ``edges_df`` must have a ``doc_id`` and a smaller ``root``. Each iteration contracts the edges within
    every task to stars, then applies pointer jumping (redirecting each edge to its root's root) to halve long chains.
    Edges are partitioned by their larger endpoint, so a large star stays spread across tasks and does not cause skew.
    """
    while True:
        partitioned_df = (
            edges_df.distinct().repartition("doc_id").sortWithinPartitions("doc_id")
        )
        edges_df = store(partitioned_df.mapInArrow(_contract_to_stars, EDGE_SCHEMA))
        if _is_star_forest(edges_df):
            return edges_df
        parents_df = store(
            edges_df.groupBy("doc_id").agg(F.min("root")).toDF("root", "above")
        )
        edges_df = lookup_join(edges_df, parents_df, "root").select(
            "doc_id", F.coalesce("above", "root").alias("root")
        )
