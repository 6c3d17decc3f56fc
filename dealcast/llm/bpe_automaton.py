"""A DFA over tokens that accepts exactly the token sequences produced by byte-pair encoding (BPE).

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It starts
with one state that has a self-loop for every byte. Each merge of ``left`` and ``right`` then adds a gadget:

1. wherever ``left`` followed by ``right`` is accepted, a transition on the merged token leads to the same state;
2. transitions on ``left`` are redirected to a copy of their target state that has no transition on ``right``.

All transitions on a token share a target state, so the transition table stores only each token's target and each
state's disallowed tokens. A state that disallows ``right`` also disallows the tokens that later merges derive from
``right``. Those tokens get adjacent columns, so each row compresses to a short list of gaps (disallowed ranges).
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

_NO_STATE = -1
# Disallowed in every state. Assigned to unreachable tokens, whose merges are always preempted by earlier ones.
_DEAD_COLUMN = 0


class TokenAutomaton:
    """BPE tokenization DFA. ``vocabulary`` must contain every single byte, and ``merges`` must be in priority order."""

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        byte_tokens = [vocabulary[bytes([byte])] for byte in range(256)]
        merge_rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        vocab_size = max(vocabulary.values()) + 1
        defined_tokens = set(byte_tokens)
        for left, right, merged in merge_rules:
            if (
                left not in defined_tokens
                or right not in defined_tokens
                or merged in defined_tokens
            ):
                raise ValueError(
                    "every merge must make a new token of bytes or of the results of earlier merges"
                )
            defined_tokens.add(merged)

        self.columns, widths = _column_layout(vocab_size, byte_tokens, merge_rules)
        self.targets, rows = _add_gadgets(merge_rules, self.columns, widths)
        self.gaps = array("H" if vocab_size + 1 < 1 << 16 else "I")
        self.row_starts = array("I", [0])
        for row in rows:
            self.gaps.fromlist(row.tolist())
            self.row_starts.append(len(self.gaps))

        # Index transitions for longest-prefix matching: map each label prefix to the longest token it starts with.
        label_to_token = {
            label: token
            for label, token in vocabulary.items()
            if self.columns[token] != _DEAD_COLUMN
        }
        self.longest: dict[bytes, int] = {}
        self.lengths = array("i", [0]) * vocab_size
        self.shorter = array("i", [_NO_STATE]) * vocab_size
        for label, token in label_to_token.items():
            prefix_token = _NO_STATE
            for stop in range(1, len(label)):
                prefix_token = self.longest[label[:stop]] = label_to_token.get(
                    label[:stop], prefix_token
                )
            self.longest[label], self.lengths[token], self.shorter[token] = (
                token,
                len(label),
                prefix_token,
            )

    def has_arc(self, state: int, token: int) -> bool:
        start = self.row_starts[state]
        return (
            bisect_right(
                self.gaps, self.columns[token], start, self.row_starts[state + 1]
            )
            - start
        ) % 2 == 0

    def _longest_label(self, word: bytes, start: int) -> int:
        token = _NO_STATE
        for stop in range(start + 1, len(word) + 1):
            if (candidate := self.longest.get(word[start:stop])) is None:
                break
            token = candidate
        return token

    def path(self, word: bytes) -> list[int]:
        """Tokenize ``word`` by finding the unique path from state 0 whose labels concatenate to it.

        The search tries the longest match first and backtracks when no transition applies. Each prefix of the word
        has only one path, so no position is reached twice and the running time is linear in the word length.
        """
        tokens: list[int] = []
        position, token = 0, self._longest_label(word, 0)
        while position < len(word):
            if token == _NO_STATE:
                position -= self.lengths[tokens[-1]]
                token = self.shorter[tokens.pop()]
            elif self.has_arc(self.targets[tokens[-1]] if tokens else 0, token):
                tokens.append(token)
                position += self.lengths[token]
                token = self._longest_label(word, position)
            else:
                token = self.shorter[token]
        return tokens


def _column_layout(
    vocab_size: int, byte_tokens: list[int], merge_rules: list[tuple[int, int, int]]
) -> tuple[array, list[int]]:
    """Return each token's column and width. The width spans the token followed by its derived tokens, newest first."""
    widths = [1] * vocab_size
    for left, _, merged in reversed(merge_rules):
        widths[left] += widths[merged]
    columns = array("I", [_DEAD_COLUMN]) * vocab_size
    remaining_widths = list(widths)
    next_column = _DEAD_COLUMN + 1
    for token in byte_tokens:
        columns[token] = next_column
        next_column += widths[token]
    for left, _, merged in merge_rules:
        remaining_widths[left] -= widths[merged]
        columns[merged] = columns[left] + remaining_widths[left]
    return columns, widths


def _add_gadgets(
    merge_rules: list[tuple[int, int, int]], columns: array, widths: list[int]
) -> tuple[array, list[array]]:
    """Apply the merges and return each token's target state and each state's row of sorted gap boundaries."""
    initial_row = array("I", [_DEAD_COLUMN, _DEAD_COLUMN + 1])
    target_rows = [initial_row] * len(columns)
    remaining_widths = list(widths)
    for left, right, merged in merge_rules:
        if (
            columns[left] == _DEAD_COLUMN
            or bisect_right(target_rows[left], columns[right]) % 2
        ):
            columns[merged] = _DEAD_COLUMN
        else:
            target_rows[merged] = target_rows[right]
            target_rows[left] = _with_gap(
                target_rows[left],
                columns[right],
                columns[right] + remaining_widths[right],
            )
        remaining_widths[left] -= widths[merged]
    rows_by_id = {id(row): row for row in (initial_row, *target_rows)}
    state_by_row_id = {row_id: state for state, row_id in enumerate(rows_by_id)}
    return array("I", [state_by_row_id[id(row)] for row in target_rows]), list(
        rows_by_id.values()
    )


def _with_gap(row: array, start: int, stop: int) -> array:
    """Return a copy of ``row`` that also disallows the columns in ``[start, stop)``."""
    start_index = bisect_left(row, start)
    stop_index = bisect_right(row, stop)
    boundaries = [
        boundary
        for boundary, index in ((start, start_index), (stop, stop_index))
        if index % 2 == 0
    ]
    return row[:start_index] + array("I", boundaries) + row[stop_index:]
