import html
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from dealcast.llm import jobs
from dealcast.llm.extraction import BoilerplateRules, extract_main_text
from dealcast.llm.host_templates import build_suffix_array
from dealcast.sources.scratch import create_small_table
from tests.llm.corpus import collect_by_id, generate_text, with_clashing_columns

# All pages here are synthetic, some with deliberately malformed markup.
SINGLE_PAGES = {
    None: "",
    "": "",
    "plain &amp; simple\n text": "plain & simple text",
    "<title>a</title><script>b='</p>'</script>c<!-- d --><style>e</style>": "c",
    "<p>a<b>b</b>&#233;<br>c<p>d&nbsp;e": "abé c d e",
    "<nav>a</nav><div class='top-ad'>b</div><article><h1>c</h1><p>d</article><div id=comments>e</div>f": "c d",
    "<form><div class='has-sidebar'><main><p>a</p><aside><article>b</article></aside></main></div></form>": "a",
    "<article><header><h1>a</h1>by b</header><p>c<form>d</form><p hidden>e</p><footer>f</footer></article>": "a c",
    "<ul><li><a href=/>Home</a><li><a href=/x>News</a></ul><p>one <a href=/y>link</a> in prose": "one link in prose",
    "<p class=notice>a<div>b</div></span></div><![odd]><p>1 < 2 <b>c": "b 1 < 2 c",
    "<div>" * 5000 + generate_text(0, 50_000): generate_text(0, 50_000),
}


def pages(spark, rows):
    return with_clashing_columns(
        create_small_table(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
    )


def extract_texts(spark, rows, **options):
    return {
        page_id: row.text
        for page_id, row in collect_by_id(
            extract_main_text(pages(spark, rows), **options)
        ).items()
    }


def make_templated_page(host_seed: int, page_id: int) -> str:
    """Build a page whose boilerplate cannot be identified from its markup alone."""
    menu = "".join(f"<div>{word}</div>" for word in generate_text(host_seed, 6).split())
    return f"{menu}<div>{generate_text(page_id, 40)}</div><div>{generate_text(host_seed + 1, 12)}</div><div>{generate_text(host_seed + 2, 20)} {page_id}</div>"


def test_extracts_text_from_standalone_pages(spark):
    rows = [(page_id, None, markup) for page_id, markup in enumerate(SINGLE_PAGES)]
    assert extract_texts(spark, rows) == dict(enumerate(SINGLE_PAGES.values()))


@pytest.mark.parametrize("shard_pages", [1000, 25])
def test_removes_boilerplate_repeated_within_a_host(spark, as_if_large, shard_pages):
    rows = [
        (
            page_id,
            f"https://www.Large.example:8/{page_id}",
            make_templated_page(10, page_id),
        )
        for page_id in range(100, 300)
    ]
    rows += [
        (page_id, f"http://small.example/{page_id}", make_templated_page(20, page_id))
        for page_id in (300, 301)
    ]
    rows.append((302, "http://other.example/", f"<div>{generate_text(11, 12)}</div>"))
    expected = {page_id: generate_text(page_id, 40) for page_id in range(100, 302)} | {
        302: generate_text(11, 12)
    }
    assert extract_texts(spark, rows, shard_pages=shard_pages) == expected


def compute_expected_main_texts(
    host_pages: list[list[str]], in_article: bool
) -> list[str]:
    """Compute the main text of each of a host's distinct pages by brute-force n-gram counting."""
    rules = BoilerplateRules()
    quorum = rules.article_quorum if in_article else rules.quorum
    ngram_size = rules.run_tokens
    min_pages = max(quorum.pages, math.ceil(quorum.share * len(host_pages)))
    tokens_by_page = [f"| {' | '.join(blocks)} |".split() for blocks in host_pages]
    ngrams_by_page = [
        [
            tuple(tokens[start : start + ngram_size])
            for start in range(len(tokens) - ngram_size + 1)
        ]
        for tokens in tokens_by_page
    ]
    page_counts = Counter(ngram for ngrams in ngrams_by_page for ngram in set(ngrams))
    main_texts = []
    for blocks, ngrams in zip(host_pages, ngrams_by_page, strict=True):
        covered = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if page_counts[ngram] >= min_pages
            for offset in range(ngram_size)
        }
        content_blocks, start = [], 1
        for block in blocks:
            positions = range(start, start + len(block.split()))
            content_blocks += [block] * (
                len(covered.intersection(positions)) < rules.coverage * len(positions)
            )
            start = positions.stop + 1
        main_texts.append(" ".join(content_blocks))
    return main_texts


@pytest.mark.parametrize("shard_pages", [1000, 20, 1])
def test_host_level_counts_are_independent_of_sharding(spark, as_if_large, shard_pages):
    rng = random.Random(0)
    host_pages = [[generate_text(page_id, 20)] for page_id in range(200)]
    # Add blocks with page counts on either side of both quorum thresholds (40 and 160 of these pages).
    for block_index, n_pages in enumerate(
        [2, 19, 21, *[39, 40, 41] * 8, 159, 160, 161, 200]
    ):
        for blocks in rng.sample(host_pages, n_pages):
            blocks.append(generate_text(1000 + block_index, rng.choice([9, 9, 9, 12])))
    markups = ["".join(f"<p>{block}</p>" for block in blocks) for blocks in host_pages]
    url_markup_pairs = [("http://plain.example/", markup) for markup in markups]
    url_markup_pairs += [
        ("http://marked.example/", f"<article>{markup}</article>") for markup in markups
    ]
    expected = compute_expected_main_texts(
        host_pages, False
    ) + compute_expected_main_texts(host_pages, True)
    url_markup_pairs += [
        ("http://plain.example/", f"{markups[0]}<aside>advert {copy_index}</aside>")
        for copy_index in range(200)
    ]
    rows = [(page_id, *pair) for page_id, pair in enumerate(url_markup_pairs)]
    assert extract_texts(spark, rows, shard_pages=shard_pages) == dict(
        enumerate(expected + expected[:1] * 200)
    )


def test_handles_host_with_pages_shorter_than_an_ngram(spark):
    rows = [
        (page_id, "http://a.example/", markup)
        for page_id, markup in enumerate([None, "", "<p>a", "<p>a b"])
    ]
    assert extract_texts(spark, rows, shard_pages=1) == {0: "", 1: "", 2: "a", 3: "a b"}


def test_articles_keep_quotes_and_drop_sitewide_boilerplate(spark):
    quote = generate_text(1, 30)
    boilerplate = generate_text(2, 15)
    bodies = {
        page_id: generate_text(page_id, 30) + f"<p>{quote}" * (page_id % 2)
        for page_id in range(10, 20)
    }
    rows = [
        (page_id, "http://a.example/", f"<article><p>{body}<p>{boilerplate}</article>")
        for page_id, body in bodies.items()
    ]
    assert extract_texts(spark, rows) == {
        page_id: body.replace("<p>", " ") for page_id, body in bodies.items()
    }


def test_preserves_duplicate_pages_and_text_repeated_within_a_page(spark):
    line = generate_text(0, 30)
    rows = [
        (page_id, "http://a.example/", f"<p>{line}<p>{line}")
        for page_id in (1, 1, 2, None)
    ]
    assert [row.text for row in extract_main_text(pages(spark, rows)).collect()] == [
        f"{line} {line}"
    ] * 4
    assert extract_texts(spark, []) == {}


def test_suffix_array_is_sorted():
    tokens = np.random.default_rng(0).integers(0, 3, 500)
    suffix_array, ranks = build_suffix_array(tokens, 6)
    prefixes = [tuple(tokens[start : start + 6]) for start in suffix_array]
    assert prefixes == sorted(prefixes)
    assert ranks.tolist() == [
        sorted(set(prefixes)).index(prefix) + 1 for prefix in prefixes
    ]


def test_page_texts_match_article_text_on_sample_data(spark, medium_data):
    actual = collect_by_id(jobs.page_texts(spark, medium_data))
    for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual.pop(page["page_id"])[1:4] == (page["url"], text, len(text))
    assert not actual
