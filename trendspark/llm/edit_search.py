"""Approximate multi-pattern search over words, using a pigeonhole filter and Myers' algorithm."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick

# Match runs of letters and digits. Thai, Lao, kana and Han are written without spaces, so each
# character in those scripts is treated as a word.
_WORD = re.compile(r"[^\W_\u0e00-\u0eff\u3040-\u9fff]+|[^\W_]")
_CROWD_PLACES = 16

# (item index, word offset of the end of the piece within that item)
_Occurrence = tuple[int, int]


class Match(NamedTuple):
    """An item's best match, with its span in the text as code point offsets."""

    item: int
    item_words: int
    distance: int
    start: int
    end: int


class _FrequentPieceIndex:
    """Inverted index for a piece shared by many items, such as a phrase from a question template.

    A match with at most k edits preserves at least one of any k + 1 words of its item. Each
    occurrence is therefore indexed by k + 1 words from ``get_signature_words``, and is a candidate
    only if one of them appears within ``radius`` words of a hit.
    """

    def __init__(
        self,
        occurrences: list[_Occurrence],
        get_signature_words: Callable[[int], set[str]],
        radius: int,
    ) -> None:
        self._places_by_word = defaultdict(list)
        self._reach = radius
        for occurrence in occurrences:
            for word in get_signature_words(occurrence[0]):
                self._places_by_word[word].append(occurrence)

    def places_near(self, words: list[str], hit_end: int) -> set[_Occurrence]:
        """Return the candidate occurrences for a hit that ends at word offset ``hit_end``."""
        nearby_words = set(words[max(0, hit_end - self._reach) : hit_end + self._reach])
        return {
            occurrence
            for word in nearby_words
            for occurrence in self._places_by_word.get(word, ())
        }


class PieceIndex:
    """Index of items split into k + 1 pieces, so any match within k edits contains one exactly."""

    def __init__(self, items: Sequence[str], error_rate: float, min_words: int) -> None:
        if not 0 <= error_rate < 1:
            raise ValueError("error_rate must be at least 0 and less than 1")
        self._items = [_normalize_text(item).split() for item in items]
        self._budgets = [int(error_rate * len(words)) for words in self._items]
        self._short_items = defaultdict(list)
        postings = defaultdict(list)
        for item, (words, max_edits) in enumerate(zip(self._items, self._budgets)):
            if len(words) >= max(min_words, 1):
                boundaries = (
                    len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
                )
                for start, end in pairwise(boundaries):
                    postings[_join_and_pad(words[start:end])].append((item, end))
            elif words:
                self._short_items[_join_and_pad(words)].append(item)

        self._pieces = ahocorasick.Automaton()
        for piece, occurrences in (postings | self._crowds(postings)).items():
            self._pieces.add_word(piece, occurrences)
        self._pieces.make_automaton()

    def search(self, text: str) -> Iterator[Match]:
        """Yield the best match for each item within its edit limit, preferring the first on ties."""
        normalized = _normalize_text(text)
        windows = self._windows(normalized)
        words = normalized.split() if windows else []
        spans = None
        for item, intervals in windows.items():
            pattern = self._items[item]
            distance, end = min(
                _best_match_in_range(pattern, words, *interval)
                for interval in _merge_intervals(intervals)
            )
            if distance <= self._budgets[item]:
                preceding_words = words[max(0, end - len(pattern) - distance) : end]
                _, length = closest_occurrence(pattern[::-1], preceding_words[::-1])
                spans = spans or [word.span() for word in _WORD.finditer(text)]
                yield Match(
                    item,
                    len(pattern),
                    distance,
                    spans[end - length][0],
                    spans[end - 1][1],
                )

    def _crowds(
        self, postings: dict[str, list[_Occurrence]]
    ) -> dict[str, _FrequentPieceIndex]:
        """Build secondary indexes for pieces with too many occurrences to verify on every hit."""
        frequent = {
            piece: occurrences
            for piece, occurrences in postings.items()
            if len(occurrences) > _CROWD_PLACES
        }
        word_counts = Counter(chain.from_iterable(self._items) if frequent else ())

        @cache
        def get_rarest_words(item: int) -> set[str]:
            return set(
                sorted(self._items[item], key=word_counts.get)[
                    : self._budgets[item] + 1
                ]
            )

        def get_radius(occurrences: list[_Occurrence]) -> int:
            return max(
                len(self._items[item]) + self._budgets[item] for item, _ in occurrences
            )

        return {
            piece: _FrequentPieceIndex(entries, get_rarest_words, get_radius(entries))
            for piece, entries in frequent.items()
        }

    def _windows(self, normalized: str) -> dict[int, list[tuple[int, int]]]:
        """Return, per item, the word ranges around exact hits that could contain a full match."""
        windows = defaultdict(list)
        for item in self._short_items.get(normalized, ()):
            windows[item].append((0, len(self._items[item])))

        word_offset, char_offset, words = 0, 0, None
        for trailing_space, occurrences in (
            self._pieces.iter(normalized) if len(self._pieces) else ()
        ):
            word_offset += normalized.count(" ", char_offset, trailing_space)
            char_offset = trailing_space
            if isinstance(occurrences, _FrequentPieceIndex):
                words = words or normalized.split()
                occurrences = occurrences.places_near(words, word_offset)
            for item, piece_end in occurrences:
                start = word_offset - piece_end
                max_edits = self._budgets[item]
                end = start + len(self._items[item])
                windows[item].append((max(0, start - max_edits), end + max_edits))
        return windows


def closest_occurrence(pattern: Sequence[str], text: Sequence[str]) -> tuple[int, int]:
    """Return the minimum edit distance to any span of ``text`` and the first such span's end.

    Uses Myers' bit-parallel algorithm (J. ACM 46, 1999). Two bit vectors, with one bit per pattern
    symbol, encode the positive and negative vertical deltas in the current column of the distance
    matrix.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    column_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1

    vertical_pos = column_mask
    vertical_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos >> last_row & 1) - (horizontal_neg >> last_row & 1)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & column_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & column_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _best_match_in_range(
    pattern: list[str], words: list[str], start: int, end: int
) -> tuple[int, int]:
    distance, relative_end = closest_occurrence(pattern, words[start:end])
    return distance, start + relative_end


def _normalize_text(text: str) -> str:
    return _join_and_pad(_WORD.findall(text)).casefold()


def _join_and_pad(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
