"""Extract the main text of web pages by removing each host's boilerplate.

Pages are parsed map-side, so only their visible text is shuffled. ``find_host_templates`` uses a suffix array to find
the n-grams shared by many distinct pages of a host. Blocks covered by them are dropped, and unique text is kept.

Frequency alone is not enough: ads and user comments vary between pages, and some hosts have only one page. Blocks
that the markup places outside the article are therefore dropped as well.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.llm.arrays import counts_to_offsets
from dealcast.llm.batches import (
    from_lists,
    map_bytes,
    iter_row_slices,
    to_lists,
    encode_utf8,
)
from dealcast.llm.host_templates import (
    SHARD_PAGES,
    FrequencyThreshold,
    TokenStream,
    find_host_templates,
)
from dealcast.llm.html_blocks import Block, Zone, parse_text_blocks
from dealcast.operators.joins import lookup_join
from dealcast.sources.scratch import materialize

_PARSED_SCHEMA = (
    "blocks array<string>, eligible array<boolean>, in_article array<boolean>"
)
_EXTRACTED_SCHEMA = (
    "page_id long, url string, text string, n_blocks long, n_repeated_blocks long"
)


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for boilerplate detection.

    A block counts as repeated if at least ``coverage`` of its words are in n-grams of length ``run_tokens`` whose
    frequency across the host's distinct pages meets ``quorum``. Articles quote each other, so blocks inside an article
    use ``article_quorum`` instead. Outside articles, a block with link density above ``max_linked`` is navigation.
    """

    run_tokens: int = 8
    coverage: float = 0.7
    quorum: FrequencyThreshold = FrequencyThreshold(share=0.2, pages=2)
    article_quorum: FrequencyThreshold = FrequencyThreshold(share=0.8, pages=5)
    max_linked: float = 0.5


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info, port or "www.", or null if there is no host."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]+)"
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    shard_pages: int = SHARD_PAGES,
) -> DataFrame:
    """Return ``page_id, url, text, n_blocks, n_repeated_blocks`` for each row of ``pages`` (``page_id, url, html``).

    ``text`` joins the retained blocks in page order, with character references decoded and whitespace collapsed.
    ``n_blocks`` counts all visible blocks and ``n_repeated_blocks`` those repeated across the host. Frequencies are
    computed over all pages of a host; ``shard_pages`` controls task size and does not affect the result.

    Null or empty HTML produces empty text, and a page without a host is processed in isolation. Every input row has
    an output row, but pages with identical text are counted once, so duplicates are not mistaken for boilerplate.
    Extra columns are ignored, and empty input produces an empty DataFrame.
    """
    parsed_df = materialize(_parse_pages(pages, rules))
    thresholds = {"template": rules.quorum, "article_template": rules.article_quorum}
    templates_df = find_host_templates(
        parsed_df, rules.run_tokens, thresholds, shard_pages
    )
    return lookup_join(parsed_df, templates_df, "host").mapInArrow(
        partial(_strip_boilerplate, rules), _EXTRACTED_SCHEMA
    )


def _parse_pages(pages: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Parse pages into the input schema of ``find_host_templates``. A page without a host gets a unique host key."""
    page_col = map_bytes(
        encode_utf8("html"), partial(_parse_html_batch, rules), _PARSED_SCHEMA
    ).alias("page")
    parsed_df = pages.select(F.col("page_id").cast("long"), "url", page_col).select(
        "page_id", "url", "page.*"
    )
    eligible_blocks = F.filter("blocks", lambda _, index: F.get("eligible", index))
    return parsed_df.withColumn("row", F.monotonically_increasing_id()).withColumns(
        {
            "host": F.coalesce(
                extract_host("url"), F.concat(F.lit("/"), F.col("row").cast("string"))
            ),
            "identity": F.xxhash64(F.array_join(eligible_blocks, " ")),
            "content": F.xxhash64("blocks"),
            "bytes": F.octet_length(F.array_join("blocks", " ")),
        }
    )


def _parse_html_batch(rules: BoilerplateRules, htmls: pa.Array) -> pa.Array:
    pages = [
        parse_text_blocks(html.decode(errors="replace")) for html in htmls.to_pylist()
    ]
    mask_type = pa.list_(pa.bool_())
    fields = {
        "blocks": pa.array(
            [[block.text for block in page] for page in pages], pa.list_(pa.string())
        ),
        "eligible": pa.array(
            [_eligible_block_mask(page, rules) for page in pages], mask_type
        ),
        "in_article": pa.array(
            [[block.zone == Zone.ARTICLE for block in page] for page in pages],
            mask_type,
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _eligible_block_mask(blocks: list[Block], rules: BoilerplateRules) -> list[bool]:
    """Return a mask of the blocks in the page's highest-ranked content zone, excluding navigation blocks."""
    best_zone = max([Zone.UNMARKED, *(block.zone for block in blocks)])
    return [
        block.zone == best_zone
        and (best_zone == Zone.ARTICLE or block.linked <= rules.max_linked)
        for block in blocks
    ]


def _count_template_words(
    stream: TokenStream, runs: np.ndarray, templates: pa.ListArray
) -> np.ndarray:
    """Count the words per block covered by n-grams whose hashes (``runs``) are in the page's sorted template."""
    template_hashes, offsets = from_lists(
        pc.fill_null(templates, pa.scalar([], templates.type))
    )
    in_template = np.zeros(len(runs), bool)
    for page_bounds, template_bounds in zip(
        pairwise(stream.run_offsets.tolist()), pairwise(offsets.tolist()), strict=True
    ):
        if len(template := template_hashes[slice(*template_bounds)]):
            page_hashes = runs[slice(*page_bounds)]
            in_template[slice(*page_bounds)] = (
                template.take(np.searchsorted(template, page_hashes), mode="clip")
                == page_hashes
            )
    is_covered = np.zeros(len(stream.tokens), bool)
    match_starts = stream.starts[in_template]
    for shift in range(stream.run_tokens):
        is_covered[match_starts + shift] = True
    return np.diff(counts_to_offsets(is_covered[stream.places])[stream.word_offsets])


def _strip_boilerplate(
    rules: BoilerplateRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_row_slices(counts_to_offsets(batch["bytes"].to_numpy())):
            yield _extract_main_text_batch(batch[row_slice], rules)


def _extract_main_text_batch(
    pages: pa.RecordBatch, rules: BoilerplateRules
) -> pa.RecordBatch:
    stream = TokenStream(pages["blocks"], rules.run_tokens)
    is_eligible, in_article = (
        pages[name].flatten().to_numpy(zero_copy_only=False)
        for name in ("eligible", "in_article")
    )
    count_covered = partial(
        _count_template_words, stream, stream.run_hashes(stream.starts)
    )
    n_covered_words = np.where(
        in_article,
        count_covered(pages["article_template"]),
        count_covered(pages["template"]),
    )
    is_repeated = n_covered_words >= rules.coverage * np.diff(stream.word_offsets)
    keep_mask = is_eligible & ~is_repeated
    return pa.record_batch(
        {
            "page_id": pages["page_id"],
            "url": pages["url"],
            "text": pc.binary_join(
                to_lists(
                    stream.blocks.filter(keep_mask),
                    counts_to_offsets(keep_mask)[stream.block_offsets],
                ),
                " ",
            ),
            "n_blocks": np.diff(stream.block_offsets),
            "n_repeated_blocks": np.diff(
                counts_to_offsets(is_repeated)[stream.block_offsets]
            ),
        }
    )
