"""Lexicon-based toxicity scoring. The lexicon can be extended and reweighted by training on labelled documents.

Matched term weights are summed and scaled by ``BASE_WORDS / (BASE_WORDS + words)``, which behaves like a count for
short texts and a density for long ones. The score is the sigmoid of that value plus a bias.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.llm.arrays import offsets_to_row_indices
from dealcast.llm.batches import (
    CHUNK_BYTES,
    Texts,
    to_contiguous_array,
    from_lists,
    map_bytes,
    iter_row_slices,
    encode_utf8,
)
from dealcast.llm.lexicon import LexiconMatcher, fold
from dealcast.sources.scratch import working_tables

TOXICITY_THRESHOLD = 0.7
BASE_WORDS = 100

# Common English insults and obscenities (strong), and words that are offensive only in some contexts (mild).
_STRONG_TERMS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "cunt*",
    "dickhead*",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "moron*",
    "motherfuck*",
    "piece of shit",
    "scumbag*",
    "shithead*",
    "slut*",
    "whore*",
)
_MILD_TERMS = (
    "bullshit",
    "clown",
    "disgusting",
    "dumb",
    "hate you",
    "jerk",
    "loser",
    "losers",
    "pathetic",
    "scum",
    "shit",
    "shut up",
    "stupid",
    "trash",
    "worthless",
)
# Allowlist of phrases that use these terms harmlessly.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb terminal*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can*",
    "trash collection",
)

# Candidate terms are whole words and stems of these lengths. Words longer than _MAX_WORD_CHARS are dropped as noise.
_STEM_LENGTHS = range(4, 9)
_MAX_WORD_CHARS = 40
# A candidate must occur in at least two toxic documents, at no less than this multiple of its rate in clean ones.
_MIN_LIFT = 4
# Sparsity penalty: a new term gets a non-zero weight only if the log-likelihood gradient exceeds this value.
_TOLL = 0.3
# Variance of the Gaussian prior that regularizes the weights and bias towards their initial values.
_PRIOR_VARIANCE = 100.0
_MAX_ITERATIONS = 200
_TOLERANCE = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases and bias. See :class:`~dealcast.llm.lexicon.LexiconMatcher` for matching."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(_STRONG_TERMS, 7.0)
        | dict.fromkeys(_MILD_TERMS, 4.5)
    )
    exceptions: Sequence[str] = EXCEPTIONS
    bias: float = -4.0


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Score toxicity from 0 to 1 based on the full text alone. Null or empty text scores like text with no matches."""
    matcher = LexiconMatcher(list(lexicon.weights), lexicon.exceptions)
    weights = list(lexicon.weights.values())
    bias = lexicon.bias

    def score_batch(texts: pa.Array) -> pa.Array:
        features = (
            _normalized_term_counts(matcher, text) for text in texts.to_pylist()
        )
        logits = [
            bias + sum(weights[term] * value for term, value in counts.items())
            for counts in features
        ]
        return pa.array(_sigmoid(np.array(logits)))

    return map_bytes(encode_utf8(text), score_batch, "double")


def filter_toxic_docs(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return rows whose ``text`` scores below ``threshold``, unchanged. Duplicate rows and null texts are retained."""
    return docs.filter(toxicity("text", lexicon) < threshold)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    max_examples: int = 50_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Extend and reweight the ``base`` lexicon to predict ``labels.toxic`` for ``docs`` (``doc_id, text``).

    Training uses a deterministic sample of at most ``max_examples`` labelled documents, deduplicated by text and label.
    The ``max_terms`` words and stems most associated with toxic texts become candidates; a logistic regression with
    non-negative weights then drops those that other terms make redundant.

    Rows with a null id or label are skipped, a document with conflicting labels is treated as toxic, and other columns
    are ignored. Returns ``base`` unless the sample contains both classes.
    """
    doc_labels = labels.filter(F.col("toxic").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    with working_tables(docs.sparkSession) as store:
        sample = store(
            doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        examples = docs.select("doc_id", encode_utf8("text").alias("text")).join(
            F.broadcast(sample), "doc_id"
        )
        examples = store(examples.select("text", "toxic").distinct())
        totals = dict(examples.groupBy("toxic").count().collect())
        if len(totals) < 2:
            return base
        terms = list(
            dict.fromkeys(
                [
                    *base.weights,
                    *_select_candidate_terms(
                        examples, totals[True], totals[False], max_terms
                    ),
                ]
            )
        )
        featurize = partial(
            _build_term_features, LexiconMatcher(terms, base.exceptions)
        )
        features = map_bytes(
            F.col("text"), featurize, "terms array<int>, amounts array<double>"
        )
        table = (
            examples.select("toxic", features.alias("evidence"))
            .select("toxic", "evidence.*")
            .toArrow()
        )
    weights, bias = _fit_weights(
        table, np.array([base.weights.get(term, 0.0) for term in terms]), base.bias
    )
    term_weights = {
        term: round(weight, 4)
        for term, weight in zip(terms, weights.tolist(), strict=True)
        if weight > 0
    }
    return Lexicon(term_weights, base.exceptions, round(bias, 4))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _normalized_term_counts(matcher: LexiconMatcher, text: bytes) -> dict[int, float]:
    counts, n_words = matcher.count(text.decode(errors="replace"))
    return {
        term: count * BASE_WORDS / (BASE_WORDS + n_words)
        for term, count in counts.items()
    }


def _build_term_features(matcher: LexiconMatcher, texts: pa.Array) -> pa.Array:
    features = [_normalized_term_counts(matcher, text) for text in texts.to_pylist()]
    terms = pa.array([list(counts) for counts in features], pa.list_(pa.int32()))
    values = pa.array(
        [list(counts.values()) for counts in features], pa.list_(pa.float64())
    )
    return pa.StructArray.from_arrays([terms, values], ["terms", "amounts"])


def _count_doc_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies, pre-aggregated over chunks of a few megabytes."""
    for batch in batches:
        for rows in iter_row_slices(Texts.of(batch["text"]).offsets, CHUNK_BYTES):
            counts_by_label = {True: Counter(), False: Counter()}
            for text, toxic in zip(
                batch["text"][rows].to_pylist(),
                batch["toxic"][rows].to_pylist(),
                strict=True,
            ):
                counts_by_label[toxic].update(set(fold(text.decode(errors="replace"))))
            for toxic, counts in counts_by_label.items():
                words = pa.array(counts.keys(), pa.string())
                doc_freqs = np.fromiter(counts.values(), np.int64)
                yield pa.record_batch(
                    {
                        "word": words,
                        "toxic": doc_freqs * toxic,
                        "clean": doc_freqs * (not toxic),
                    }
                )


def _select_candidate_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> list[str]:
    """Return the words and stems most associated with toxic texts, ranked by log-likelihood ratio.

    A stem must end at a branching point among the words of toxic texts, so "worthless" alone does not yield "worth*".
    """
    word = F.col("word")
    toxic = F.col("toxic")
    clean = F.col("clean")
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    words = examples.mapInArrow(
        _count_doc_frequencies, "word string, toxic long, clean long"
    )
    words = words.filter(F.length(word) <= _MAX_WORD_CHARS).groupBy(word).agg(*sums)
    stems = [
        F.when(F.length(word) >= size, F.concat(word.substr(1, size), F.lit("*")))
        for size in _STEM_LENGTHS
    ]
    terms = words.withColumn("term", F.explode(F.array_compact(F.array(word, *stems))))
    extended_stem = F.when(toxic > 0, F.left(word, F.length("term")))
    terms = terms.groupBy("term").agg(
        *sums, (F.min(extended_stem) < F.max(extended_stem)).alias("branches")
    )
    terms = terms.filter(F.col("branches") | ~F.col("term").endswith("*"))
    terms = terms.filter(
        (toxic >= 2) & (toxic / n_toxic >= _MIN_LIFT * clean / n_clean)
    )

    def class_llr(count: Column, total: int) -> Column:
        return count * (
            F.log(F.greatest(count, F.lit(1)) / (toxic + clean))
            - math.log(total / (n_toxic + n_clean))
        )

    top_terms = terms.orderBy(
        F.desc(class_llr(toxic, n_toxic) + class_llr(clean, n_clean)), "term"
    ).limit(max_terms)
    return [row.term for row in top_terms.collect()]


def _fit_weights(
    table: pa.Table, priors: np.ndarray, prior_bias: float
) -> tuple[np.ndarray, float]:
    """Fit a non-negative logistic regression using coordinate descent with Newton steps.

    A new term's marginal penalty decays as its weight grows, which excludes spurious terms without over-shrinking others.
    """
    labels = table["toxic"].to_numpy().astype(float)
    (terms, offsets), (values, _) = from_lists(
        to_contiguous_array(table["terms"])
    ), from_lists(to_contiguous_array(table["amounts"]))
    order = np.argsort(terms)
    rows = offsets_to_row_indices(offsets)
    indices_by_term = np.split(
        order, np.searchsorted(terms[order], np.arange(1, len(priors)))
    )
    features = [
        (term, rows[indices], values[indices])
        for term, indices in enumerate(indices_by_term)
        if len(indices)
    ]
    weights, bias = priors.copy(), prior_bias
    logits = bias + np.bincount(rows, values * weights[terms], len(labels))

    def newton_step(
        texts: np.ndarray | slice, feature_values: np.ndarray, penalty_gradient: float
    ) -> float:
        scores = _sigmoid(logits[texts])
        gradient = feature_values @ (labels[texts] - scores) - penalty_gradient
        step = gradient / (
            feature_values**2 @ (scores * (1 - scores)) + 1 / _PRIOR_VARIANCE
        )
        return max(-1.0, min(1.0, float(step)))

    for _ in range(_MAX_ITERATIONS):
        steps = [
            newton_step(
                slice(None), np.ones(len(labels)), (bias - prior_bias) / _PRIOR_VARIANCE
            )
        ]
        bias += steps[0]
        logits += steps[0]
        for term, doc_indices, feature_values in features:
            sparsity_gradient = 0.0 if priors[term] else _TOLL / (1 + weights[term])
            penalty_gradient = (
                sparsity_gradient + (weights[term] - priors[term]) / _PRIOR_VARIANCE
            )
            if step := max(
                -weights[term],
                newton_step(doc_indices, feature_values, penalty_gradient),
            ):
                weights[term] += step
                logits[doc_indices] += step * feature_values
                steps.append(step)
        if max(map(abs, steps)) < _TOLERANCE:
            break
    return weights, bias
