from itertools import permutations

from pyspark.sql import functions as F

from dealcast.llm.tables import deduplicate_by_key
from dealcast.sources.scratch import create_small_table
from tests.llm.corpus import with_clashing_columns


def test_deduplicate_by_key_is_independent_of_row_order(spark):
    retained_rows = set()
    for tied_rows in permutations([(1, "b", "web"), (1, "b", "null"), (1, "b", None)]):
        rows = [*tied_rows, (1, "a", "web"), (None, "c", "web")]
        docs = create_small_table(
            spark, rows, "doc_id long, text string, source string"
        )
        docs = with_clashing_columns(docs.coalesce(1)).withColumn(
            "tags", F.create_map(F.lit("key"), F.lit(b"value"))
        )
        retained_rows.update(
            deduplicate_by_key(docs, "doc_id", "text")
            .select("doc_id", "text", "source")
            .collect()
        )
    assert [row[:2] for row in retained_rows] == [(1, "b")]
