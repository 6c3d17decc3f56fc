"""Tiled pairwise comparison within groups of any size. A task holds at most two blocks of a group at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ("group", "low", "high")


def assign_tiles(members: DataFrame, *payload_cols: str) -> DataFrame:
    """Replicate each member to its tiles, partitioned and sorted by tile.

    The result has the ``TILE_KEYS`` columns, ``block``, ``doc_id`` and ``payload_cols``.

    Members flagged as ``settled`` do not need to be compared with each other. Each ``group`` is hash-partitioned into
    ``unsettled_blocks`` plus ``settled_blocks`` blocks, and a tile pairs an unsettled block with itself or any other
    block. The work for a group with few unsettled members is therefore linear in its size.
    """
    settled = F.col("settled")
    unsettled_blocks = F.col("unsettled_blocks")
    id_hash = F.xxhash64("doc_id")
    block = F.when(
        settled, unsettled_blocks + F.pmod(id_hash, "settled_blocks")
    ).otherwise(F.pmod(id_hash, unsettled_blocks))
    n_tiles = unsettled_blocks + F.when(settled, 0).otherwise(F.col("settled_blocks"))
    with_block = members.filter(unsettled_blocks > 0).withColumn("block", block)
    replicated = with_block.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    low = F.least("block", "partner").alias("low")
    high = F.greatest("block", "partner").alias("high")
    tiles = replicated.select("group", low, high, "block", "doc_id", *payload_cols)
    return tiles.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS)
