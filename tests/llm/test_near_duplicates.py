import random
from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dealcast.llm import candidates, jobs, near_duplicates, verification
from dealcast.llm.banding import banded_join
from dealcast.llm.chosen_path import (
    ChosenPaths,
    expected_recall,
    jaccard_join,
    runs_for_recall,
)
from dealcast.llm.components import EDGE_SCHEMA, connected_components
from dealcast.llm.minhash import MinHash
from dealcast.llm.shingles import build_shingle_sets
from dealcast.sources.scratch import materialize, create_small_table
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(texts: dict, threshold: float = 0.8) -> dict:
    """Return ``(doc_id, class_id, n_links, n_copies)`` per document by comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    links = {}
    for doc_id, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            other
            for shingle in doc_shingles
            for other in inverted_index[shingle]
            if other != doc_id
        )
        links[doc_id] = [
            other
            for other, n in overlaps.items()
            if n / (len(doc_shingles) + len(shingle_sets[other]) - n) >= threshold
        ]
    cluster_ids = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += links[doc_id]
    copies = Counter(shingle_sets.values())
    return {
        doc_id: (
            doc_id,
            cluster_ids[doc_id],
            len(links[doc_id]),
            copies[shingle_sets[doc_id]] - 1,
        )
        for doc_id in shingle_sets
    }


@pytest.fixture(scope="module")
def hard_texts():
    base = generate_text(0, 150)
    boilerplate = generate_text(1, 60)
    words = generate_text(2, 900).split()
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        generate_text(3, 20_000),
        replace_random_words(generate_text(3, 20_000), 0, 100),
    ]
    texts += (
        [base] * 40
        + [base.upper()]
        + [replace_random_words(base, seed, 1 + seed % 5) for seed in range(120)]
    )
    texts += [
        f"{boilerplate} {generate_text(100 + seed, 5 + seed)}" for seed in range(60)
    ]
    texts += [" ".join(words[start : start + 104]) for start in range(0, 400, 10)]
    # Boundary cases: Jaccard similarities of exactly 80/100 and 79/100.
    texts += [
        generate_text(4, 104),
        " ".join(generate_text(4, 104).split()[:84]),
        generate_text(5, 104),
        " ".join(generate_text(5, 104).split()[:83]),
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts) - 1)
    return dict(zip([*ids, 2**63 - 1], texts, strict=True))


@pytest.mark.parametrize(
    "join",
    [banded_join, partial(jaccard_join, leaf_size=6, max_depth=3)],
    ids=["bands", "paths"],
)
def test_clusters_and_links_match_brute_force(
    spark, as_if_large, monkeypatch, hard_texts, join
):
    monkeypatch.setattr(verification, "BLOCK_DOCUMENTS", 30)
    monkeypatch.setattr(candidates, "BLOCK_MEMBERS", 20)
    assert collect_by_id(join(documents(spark, hard_texts))) == brute_force(hard_texts)


def test_large_near_duplicate_group_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(verification, "BLOCK_DOCUMENTS", 50)
    rows = [
        (
            doc_id,
            0,
            replace_random_words(generate_text(0, 200), doc_id, 1).encode(),
            196,
            2,
        )
        for doc_id in range(600)
    ]
    members = create_small_table(
        spark, rows, "doc_id long, group long, text binary, shingles long, copies long"
    )
    links = verification.verify_candidate_links(members, 5, 0.8, materialize)
    assert collect_by_id(links) == {doc_id: (doc_id, 0, 1198) for doc_id in range(600)}


def test_job_matches_brute_force_on_sample_data(spark, small_data):
    table = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"], strict=True))
    assert collect_by_id(jobs.jaccard_classes(spark, small_data)) == brute_force(texts)


def test_handles_duplicate_and_null_ids(spark):
    text = generate_text(0, 30)
    docs = documents(
        spark, [(1, text), (1, text), (1, None), (2, text), (None, text), (3, "other")]
    )
    clusters_df = jaccard_join(docs)
    assert sorted(clusters_df.collect()) == [(1, 1, 1, 1), (2, 1, 1, 1), (3, 3, 0, 0)]
    deduplicated_df = near_duplicates.deduplicate_by_cluster(docs, clusters_df)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, text),
        (3, "other"),
    ]


def test_banded_join_handles_empty_input(spark):
    assert banded_join(documents(spark, [])).collect() == []


def test_chosen_paths_reach_expected_recall_at_threshold():
    texts = [
        text
        for seed in range(1500)
        for text in (
            generate_text(seed, 104),
            " ".join(generate_text(seed, 104).split()[:84]),
        )
    ]
    signatures = MinHash().signatures(
        build_shingle_sets(pa.array(texts, pa.binary()), 5)
    )
    paths = ChosenPaths(
        0.8, runs_for_recall(0.8, 0.95, 4, 128), leaf_size=1, max_depth=4, seed=0
    )
    buckets = paths.roots(signatures)
    members = np.repeat(np.arange(len(texts)), buckets.shape[1])
    buckets = buckets.ravel()
    for _ in range(3):
        buckets, offsets = paths.children(buckets, signatures[members])
        members = np.repeat(members, np.diff(offsets))
    assignments = set(zip(members.tolist(), buckets.tolist(), strict=True))
    recalled_pairs = {
        member // 2
        for member, bucket in assignments
        if (member ^ 1, bucket) in assignments
    }
    assert len(recalled_pairs) / 1500 == pytest.approx(
        expected_recall(0.8, paths.runs, 4, 128), abs=0.04
    )
    assert runs_for_recall(0.8, 0.999, 4, 128) > paths.runs


def test_connected_components_on_long_chains_and_star_graph(spark, as_if_large):
    ids = random.Random(0).sample(range(1000), 400)
    groups = [ids[:150], ids[150:200], ids[200:]]
    edges = [
        *pairwise(groups[0]),
        *pairwise(groups[1]),
        *((groups[2][0], other) for other in groups[2][1:]),
    ]
    edges_df = create_small_table(
        spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    expected = {
        doc_id: min(group)
        for group in groups
        for doc_id in group
        if doc_id != min(group)
    }
    assert dict(connected_components(edges_df, materialize).collect()) == expected


def test_minhash_fingerprints_estimate_jaccard_similarity(spark):
    base, minhash = generate_text(0, 400), MinHash()
    pairs = [(base, replace_random_words(base, 0, n)) for n in (0, 2, 10, 40, 400)] + [
        (None, ""),
        ("", "word"),
        ("A b", "a  B"),
    ]
    pairs.append(
        (
            generate_text(1, 30_000),
            generate_text(1, 15_000) + " " + generate_text(2, 15_000),
        )
    )
    pairs_df = create_small_table(spark, pairs, "one string, other string")
    pairs_df = pairs_df.withColumns(
        {"a": minhash.fingerprint("one"), "b": minhash.fingerprint("other")}
    )
    for row in pairs_df.withColumn("likeness", minhash.likeness("a", "b")).collect():
        left = shingles(row.one)
        right = shingles(row.other)
        assert row.likeness == pytest.approx(
            len(left & right) / len(left | right), abs=0.13
        )
        assert (row.a == row.b) == (left == right)
        assert len(row.a) == 4 * minhash.permutations
