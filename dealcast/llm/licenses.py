"""License notice detection using templates compiled into a single word-level automaton.

A template consists of required text and two kinds of marked regions:

- ``<<beginOptional>>...<<endOptional>>`` marks optional text. These regions can be nested.
- ``<<var;name="...";match="...">>`` marks variable text that must match a rule. Rules support groups, ``|`` and ``?``.
  ``.+`` and ``.*`` match any words up to a configured limit, and ``.{0,20}`` as many words as could fit in 20
  characters. A notice can start anywhere in a text, so leading wildcards are not included in the match.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Matching therefore ignores
layout and punctuation, but fails if a single word of the required text differs.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from dealcast.llm.batches import Texts, map_bytes, encode_utf8
from dealcast.llm.license_templates import BASE_PHRASES, TEMPLATES

_NORMALIZATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)(.*?)>>", re.DOTALL)
# Rule syntax: escaped whitespace or punctuation, a single optional character, an innermost group, and a wildcard.
_SEPARATOR = re.compile(r"\\[s\W][+*?]?")
_OPTIONAL_CHARACTER = re.compile(r"([^()+*}])\?")
_GROUP = re.compile(r"\((?:\?:)?([^()]*)\)(\?)?")
_WILDCARD_PATTERN = re.compile(r"\.([+*]|\{\d+,\d+\})\??")
# Symbol for out-of-vocabulary words. A transition with this label matches any word.
_ANY_WORD = 0
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
        "matches": pa.list_(
            pa.struct({"label": pa.string(), "start": pa.int64(), "stop": pa.int64()})
        ),
    }
)


class LicenseMatch(NamedTuple):
    """A labeled license notice spanning word positions ``start`` (inclusive) to ``stop`` (exclusive)."""

    label: str
    start: int
    stop: int


def read_templates(
    directory: str | Path, suffix: str = ".template.txt"
) -> list[tuple[str, str]]:
    """Read (label, template) pairs from a local directory of files named like ``MIT.template.txt``."""
    files = sorted(Path(directory).glob(f"*{suffix}"))
    return [
        (file.name.removesuffix(suffix).lower(), file.read_text(encoding="utf-8"))
        for file in files
    ]


def _expand_alternatives(rule: str) -> list[str]:
    """Expand a rule's groups, alternations and optional parts into all possible alternatives."""
    normalized = _OPTIONAL_CHARACTER.sub(r"(\1)?", _SEPARATOR.sub(" ", rule))
    pending, expanded = {f"({normalized})"}, set()
    while pending:
        if group := _GROUP.search(text := pending.pop()):
            choices = group[1].split("|") + ([""] if group[2] else [])
            pending.update(
                text[: group.start()] + choice + text[group.end() :]
                for choice in choices
            )
        elif re.search(r"[][(){}\\^$*+?]", _WILDCARD_PATTERN.sub(" ", text)):
            raise ValueError(
                f"a rule may only have wording, groups, |, ? and runs of any characters: {rule}"
            )
        else:
            expanded.add(text)
    return sorted(expanded)


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) over words, with one accepting state per template."""

    def __init__(
        self, templates: Iterable[tuple[str, str]], max_replaced_words: int = 0
    ):
        self.max_replaced_words = max_replaced_words
        self.symbols: dict[int, int] = {}
        self.arcs: list[dict[int, set[int]]] = []
        self.skips: list[set[int]] = []
        self.initial: set[int] = set()
        self.initial.add(start := self._new_state())
        self.labels = {
            self._compile(template, start): label for label, template in templates
        }

        # Epsilon transitions (skips) only lead to later states, so one backward pass computes every epsilon closure.
        closures = [{state} for state in range(len(self.arcs))]
        for state in reversed(range(len(closures))):
            closures[state].update(
                *(closures[successor] for successor in self.skips[state])
            )
        for arcs in self.arcs:
            for targets in arcs.values():
                targets.update(*[closures[target] for target in targets])
        if self.initial & self.labels.keys():
            raise ValueError("a template needs mandatory wording")

        self.hashes = np.array(sorted(self.symbols) or [0], np.uint64)
        self.hash_symbols = np.array(
            [
                self.symbols.get(word_hash, _ANY_WORD)
                for word_hash in self.hashes.tolist()
            ]
        )
        self.opens = np.zeros(len(self.symbols) + 1, bool)
        self.opens[
            [symbol for state in self.initial for symbol in self.arcs[state]]
        ] = True
        self.known_tails = np.zeros(1 << 16, bool)
        self.known_tails[self.hashes.astype(np.uint16)] = True

    def _new_state(self, *epsilon_sources: int) -> int:
        for state in epsilon_sources:
            self.skips[state].add(len(self.arcs))
        if self.initial.intersection(epsilon_sources):
            self.initial.add(len(self.arcs))
        self.arcs.append({})
        self.skips.append(set())
        return len(self.arcs) - 1

    def _arc(self, state: int, symbol: int) -> int:
        target = self._new_state()
        self.arcs[state].setdefault(symbol, set()).add(target)
        return target

    def _wording(self, text: str, state: int) -> int:
        for word_hash in (
            Texts.of(pa.array([text])).words(_NORMALIZATION_TABLE).hashes.tolist()
        ):
            state = self._arc(
                state, self.symbols.setdefault(word_hash, len(self.symbols) + 1)
            )
        return state

    def _free_words(self, quantifier: str, state: int) -> int:
        if state in self.initial:
            return state
        required = quantifier == "+"
        max_words = self.max_replaced_words
        if quantifier.startswith("{"):
            min_chars, max_chars = map(int, quantifier.strip("{}").split(","))
            required = min_chars > 0
            max_words = (max_chars + 1) // 2
        chain = [state]
        for _ in range(max_words):
            chain.append(self._arc(chain[-1], _ANY_WORD))
        return self._new_state(*(chain[1:] if required else chain))

    def _alternative(self, text: str, state: int) -> int:
        for index, part in enumerate(_WILDCARD_PATTERN.split(text)):
            state = (
                self._free_words(part, state)
                if index % 2
                else self._wording(part, state)
            )
        return state

    def _replaceable(self, attributes: str, state: int) -> int:
        rule = re.search(r'match="(.*?)"\s*(?:;|$)', attributes, re.DOTALL)
        if not rule:
            raise ValueError(
                f"a replaceable region needs a rule to match: {attributes}"
            )
        return self._new_state(
            *[self._alternative(text, state) for text in _expand_alternatives(rule[1])]
        )

    def _compile(self, template: str, start: int) -> int:
        """Add a template's states to the automaton and return its accepting state."""
        state = self._new_state(start)
        offset = 0
        optional_stack = []
        for tag in _MARKUP.finditer(template):
            state = self._wording(template[offset : tag.start()], state)
            offset = tag.end()
            if tag[1] == "var":
                state = self._replaceable(tag[2], state)
            elif tag[1] == "beginOptional":
                optional_stack.append(state)
            elif optional_stack:
                state = self._new_state(state, optional_stack.pop())
            else:
                raise ValueError("<<endOptional>> without <<beginOptional>>")
        if optional_stack:
            raise ValueError("<<beginOptional>> without <<endOptional>>")
        return self._new_state(self._wording(template[offset:], state))

    def _run(self, symbols: np.ndarray, start: int) -> Iterator[LicenseMatch]:
        """Return the longest match beginning at ``start`` for each label."""
        states, stops = self.initial, {}
        for position in range(start, len(symbols)):
            inputs = {int(symbols[position]), _ANY_WORD}
            states = {
                target
                for state in states
                for symbol in inputs
                for target in self.arcs[state].get(symbol, ())
            }
            if not states:
                break
            stops.update(
                {
                    self.labels[state]: position + 1
                    for state in states & self.labels.keys()
                }
            )
        return (LicenseMatch(label, start, stop) for label, stop in stops.items())

    def find(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[int, list[LicenseMatch]]:
        """Return matches keyed by row and ordered by start position, keeping only the longest at each position."""
        symbols = np.full(len(hashes), _ANY_WORD)
        candidates = np.flatnonzero(self.known_tails[hashes.astype(np.uint16)])
        slots = np.searchsorted(self.hashes, hashes[candidates]) % len(self.hashes)
        symbols[candidates] = np.where(
            self.hashes[slots] == hashes[candidates],
            self.hash_symbols[slots],
            _ANY_WORD,
        )

        matches_by_row = defaultdict(list)
        starts = np.flatnonzero(self.opens[symbols])
        for start, row in zip(
            starts,
            (np.searchsorted(offsets, starts, "right") - 1).tolist(),
            strict=True,
        ):
            if matches := list(
                self._run(
                    symbols[offsets[row] : offsets[row + 1]], int(start - offsets[row])
                )
            ):
                max_stop = max(match.stop for match in matches)
                matches_by_row[row] += [
                    match for match in matches if match.stop == max_stop
                ]
        return matches_by_row


def _scan(
    phrases: TemplateAutomaton, templates: TemplateAutomaton, texts: pa.Array
) -> pa.Array:
    words = Texts.of(texts).words(_NORMALIZATION_TABLE)
    phrase_matches = phrases.find(*words)
    template_matches = templates.find(*words)
    results = []
    for row, n_words in enumerate(np.diff(words.offsets).tolist()):
        base_matches = phrase_matches[row]
        matches = sorted(
            {*base_matches, *template_matches[row]},
            key=lambda m: (m.start, m.stop, m.label),
        )
        matched_positions = {
            position for match in matches for position in range(match.start, match.stop)
        }
        results.append(
            {
                "n_words": n_words,
                "n_base": len(base_matches),
                "first_word": base_matches[0].start if base_matches else None,
                "last_word": base_matches[-1].start if base_matches else None,
                "base_labels": sorted({match.label for match in base_matches}),
                "labels": sorted({match.label for match in matches}),
                "score": len(matched_positions) / max(n_words, 1),
                "matches": matches,
            }
        )
    return pa.array(results, _SCAN_RESULT_TYPE)


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = BASE_PHRASES,
    max_replaced_words: int = 24,
) -> DataFrame:
    """Scan each row's full ``text`` for ``templates`` (label, markup) and base ``phrases`` (phrase: label).

    Requires no shuffle. Returns ``doc_id`` and:

    - ``n_words``: the word count.
    - ``n_base``, ``first_word``, ``last_word``: the number of base phrase matches and the zero-based word positions
      where the first and last start. Both positions are null if no base phrase matches.
    - ``base_labels``, ``labels``: sorted distinct labels of the base phrase matches and of all matches, respectively.
    - ``score``: the fraction of words covered by a match, from 1 for a bare license text to near 0 for a short notice.
    - ``matches``: structs of ``label`` and the ``start`` and ``stop`` word positions.

    Null or empty text has no words and scores 0. Each input row produces one output row, including duplicates and rows
    with a null ``doc_id``. Other columns are ignored, and empty input produces empty output.
    """
    phrase_automaton = TemplateAutomaton(
        (label, phrase) for phrase, label in phrases.items()
    )
    kernel = partial(
        _scan, phrase_automaton, TemplateAutomaton(templates, max_replaced_words)
    )
    scan = map_bytes(encode_utf8("text"), kernel, from_arrow_type(_SCAN_RESULT_TYPE))
    return docs.select("doc_id", scan.alias("scan")).select("doc_id", "scan.*")
