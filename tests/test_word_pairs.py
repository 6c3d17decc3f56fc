from collections import Counter

import pytest

from dealcast.operators import word_vectors
from tests.compare import assert_rows


@pytest.mark.parametrize("pairs_per_task", [2, 1000])
def test_token_and_pair_counts_are_independent_of_flush_threshold(
    spark, monkeypatch, pairs_per_task
):
    monkeypatch.setattr(word_vectors, "PAIRS_PER_TASK", pairs_per_task)
    monkeypatch.setattr(word_vectors, "_SLICE_TEXTS", 2)
    texts = ["a b a a c", None, "", "я b", "c", "b a я я", None, ""]
    expected = Counter()
    for tokens in (text.split() for text in texts if text):
        for index, token in enumerate(tokens):
            expected.update(
                tuple(sorted([token, context]))
                for context in ["", *tokens[index + 1 : index + 3]]
            )
    df = spark.createDataFrame(zip(texts), "text string").coalesce(1)
    assert_rows(
        word_vectors._count_cooccurrences(df, "text", 2),
        [(*pair, count) for pair, count in expected.items()],
    )
