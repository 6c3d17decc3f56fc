"""Synthetic texts and tables for the corpus tests."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.sources.scratch import create_small_table

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "row",
    "size",
    "weight",
    "score",
    "scan",
    "bounds",
    "block",
    "group",
    "copies",
    "digest",
    "payload",
    "host",
    "length",
    "ordinal",
    "count",
    "toxic",
    "class_id",
    "queue",
    "odd.name",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, some containing two-byte UTF-8 characters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdefghkmnprstuwéñ", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def documents(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[tuple],
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the ``CLASHING_NAMES`` columns, in random row order."""
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    random.Random(0).shuffle(rows)
    return with_clashing_columns(
        create_small_table(spark, rows, "doc_id long, text string").repartition(
            partitions
        )
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
