import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from dealcast.llm import jobs
from dealcast.llm.mixing import mix_sources, apply_mix
from dealcast.sources.scratch import create_small_table
from tests.llm.corpus import collect_by_id, with_clashing_columns

SOURCES = ["", "B", "a", "hot", "src10", "src2", "void", "￮", "\U00010000", None]


def make_source_df(spark, rows, partitions=3):
    df = create_small_table(spark, rows, "doc_id long, source string, text string")
    return with_clashing_columns(df.repartition(partitions))


def redistribute_budget(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 2 * sizes[source]
            for source, weight in uncapped.items()
            if scale * weight > 2 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    generated = [
        (doc_id, rng.choice(SOURCES + ["hot"] * 4), "a b\t" * rng.randrange(40))
        for doc_id in range(900)
    ]
    return [
        (doc_id, source, None if source == "void" else text)
        for doc_id, source, text in generated
    ]


def test_sampled_source_sizes_are_within_one_document_of_targets(
    spark, as_if_large, rows
):
    mix = jobs.build_corpus_mix(make_source_df(spark, rows))
    rows_by_id = collect_by_id(mix.documents)
    rows_by_source = defaultdict(list)
    for doc_id, source, text in rows:
        assert rows_by_id[doc_id].size == (text or "").count("\t")
        rows_by_source[source].append(rows_by_id[doc_id])
    sizes = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    budget = 1.5 * sum(sizes.values())
    targets = redistribute_budget(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(SOURCES)}, budget
    )
    for source, group in rows_by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in group
        )
        assert abs(sum(row.taken for row in group) - targets[source]) < 40
        copies = [row.copies for row in group]
        assert max(copies) <= min(2, min(copies) + 1)

    schedule = mix.schedule.orderBy("finish", "doc_id", "epoch").collect()
    *offsets, total = accumulate((row.size for row in schedule), initial=0)
    assert [row.offset for row in schedule if row.size] == [
        offset for offset, row in zip(offsets, schedule) if row.size
    ]
    assert budget <= total < budget + 40
    first_half = Counter()
    for row in schedule:
        first_half[rows_by_id[row.doc_id].source] += row.size * (
            row.offset < budget / 2
        )
    assert all(
        first_half[source] == pytest.approx(target / 2, abs=80)
        for source, target in targets.items()
    )
    assert (
        collect_by_id(
            jobs.build_corpus_mix(
                make_source_df(spark, rows[::-1], partitions=7)
            ).documents
        )
        == rows_by_id
    )


def test_apply_mix_returns_rows_in_schedule_order(spark, as_if_large, rows):
    docs = make_source_df(spark, rows[:200])
    mix = jobs.build_corpus_mix(docs)
    scheduled = sorted(mix.schedule.select("finish", "doc_id", "epoch").collect())
    assert [row.doc_id for row in apply_mix(docs, mix).collect()] == [
        row.doc_id for row in scheduled
    ]


def test_mix_handles_duplicates_null_ids_and_invalid_weights(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (2, "a", "x y"), (None, "a", "x")]
    rows += [(3, "b", "x"), (4, "c", "x"), (5, "d", "")]
    weights = create_small_table(
        spark,
        [("a", 1.0), ("a", 2.0), ("b", None), ("d", -1.0)],
        "source string, weight double",
    )
    docs = make_source_df(spark, rows)
    mix = mix_sources(docs, weights, budget_share=10, max_epochs=3)
    assert {
        doc_id: row.taken for doc_id, row in collect_by_id(mix.documents).items()
    } == {1: 6, 2: 6, 3: 0, 4: 0, 5: 0}
    mixed_df = apply_mix(docs, mix)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 3, 2: 3}
