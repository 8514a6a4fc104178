"""Approximate matching of benchmark items in texts by word-level edit distance.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle, any passage
within that distance contains at least one piece unchanged, so only the candidate windows around
exact piece hits need to be verified.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudmart.llm.batches import Words, ranges, ngram_hashes

MATCHES_SCHEMA = (
    "array<struct<item_id:bigint,distance:int,item_words:int,end_word:int>>"
)
_COUNT_FIELDS = dict.fromkeys(["distance", "item_words", "end_word"], pa.int32())
_ARROW_MATCHES_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), **_COUNT_FIELDS}))
# Scripts written without spaces, in which each character counts as a word.
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
# Pieces are keyed by a prefix of at most this many words, to limit the distinct key lengths.
_MAX_KEY_WORDS = 6
_FILTER_BITS = 20


def tokenize_normalized(texts: pa.Array) -> Words:
    """Tokenize texts into case-folded alphanumeric words, dropping punctuation and whitespace."""
    words = Words.of(texts)
    normalized = pc.replace_substring_regex(
        words.folded_vocabulary(), r"[^\pL\pN\pM]+", " "
    )
    return words.respelled(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    )


def find_closest_passage(pattern: Sequence, text: Iterable) -> tuple[int, int]:
    """Return the edit distance and end offset of the first passage closest to ``pattern``.

    Uses the bit-vector algorithm of Myers (1999). Each column of the distance matrix is encoded as
    bit vectors of positive and negative vertical deltas (``vp``, ``vn``), with one bit per pattern
    symbol. ``hp`` and ``hn`` are the horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vn = (hp << 1) & d0 & full_mask
        vp = ((hn << 1) | ~(d0 | (hp << 1))) & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemIndex:
    """A reusable index of benchmark item pieces for approximate matching against texts."""

    def __init__(
        self, ids: Sequence, texts: pa.Array, error_percent: int, min_words: int
    ):
        words = tokenize_normalized(texts)
        self._ids, self._min_words = ids, min_words
        self._hashes = words.hashes()
        self._offsets = words.offsets
        self._lengths = words.counts
        self._budgets = np.where(
            words.counts < min_words, 0, words.counts * error_percent // 100
        )

        piece_counts = (self._budgets + 1) * (self._lengths > 0)
        items = np.repeat(np.arange(len(ids)), piece_counts)
        piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
        starts = piece_indices * self._lengths[items] // piece_counts[items]
        stops = (piece_indices + 1) * self._lengths[items] // piece_counts[items]
        key_lengths = np.minimum(stops - starts, _MAX_KEY_WORDS)
        self._pieces = {}
        for size in np.unique(key_lengths).tolist():
            indices = np.flatnonzero(key_lengths == size)
            keys = ngram_hashes(self._hashes, size)[
                self._offsets[items[indices]] + starts[indices]
            ]
            order = np.argsort(keys)
            self._pieces[size] = (
                keys[order],
                items[indices][order],
                starts[indices][order],
            )

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return the matching items for each text, with the closest passage for each item."""
        words = tokenize_normalized(texts)
        hashes = words.hashes()
        best_matches = defaultdict(dict)
        for item, text_idx, start, stop in self._windows(words, hashes):
            pattern = self._hashes[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            window = hashes[start:stop].tolist()
            max_edits = self._budgets[item]
            if len(set(pattern).difference(window)) <= max_edits:
                distance, end = find_closest_passage(pattern, window)
                if distance <= max_edits:
                    match = (
                        distance,
                        len(pattern),
                        start + end - int(words.offsets[text_idx]),
                    )
                    best_matches[text_idx][item] = min(
                        match, best_matches[text_idx].get(item, match)
                    )
        return pa.array(
            [
                [
                    (self._ids[item], *match)
                    for item, match in best_matches.get(text_idx, {}).items()
                ]
                for text_idx in range(len(texts))
            ],
            _ARROW_MATCHES_TYPE,
        )

    def _windows(self, words: Words, hashes: np.ndarray) -> Iterator[list[int]]:
        """Yield candidate windows around piece hits as ``[item index, text index, start, stop]``.

        Overlapping or adjacent windows for the same item and text are merged.
        """
        items, hits, item_starts = self._piece_hits(hashes)
        text_indices = np.searchsorted(words.offsets, hits, "right") - 1
        lengths = self._lengths[items]
        max_edits = self._budgets[items]
        starts = np.maximum(item_starts - max_edits, words.offsets[text_indices])
        stops = np.minimum(
            item_starts + lengths + max_edits, words.offsets[text_indices + 1]
        )
        is_candidate = (lengths >= self._min_words) | (
            lengths == words.counts[text_indices]
        )

        windows = np.column_stack([items, text_indices, starts, stops])[is_candidate]
        windows = windows[np.lexsort(windows.T[::-1])]
        is_group_start = np.ones(len(windows), bool)
        is_group_start[1:] = (windows[1:, :2] != windows[:-1, :2]).any(axis=1)
        is_group_start[1:] |= windows[1:, 2] > windows[:-1, 3]
        merged = np.column_stack(
            [windows[is_group_start, :3], windows[np.roll(is_group_start, -1), 3]]
        )
        return (window.tolist() for window in merged)

    def _piece_hits(self, hashes: np.ndarray) -> np.ndarray:
        """Return the item index, word offset and implied item start offset of each piece hit."""
        results = [np.zeros((3, 0), np.int64)]
        for size, (keys, items, starts) in self._pieces.items():
            key_prefilter = np.zeros(1 << _FILTER_BITS, bool)
            key_prefilter[keys >> (64 - _FILTER_BITS)] = True
            ngrams = ngram_hashes(hashes, size)
            hits = np.flatnonzero(key_prefilter[ngrams >> (64 - _FILTER_BITS)])
            lower, upper = (
                np.searchsorted(keys, ngrams[hits], side) for side in ("left", "right")
            )
            pieces, hits = ranges(lower, upper - lower), np.repeat(hits, upper - lower)
            results.append(np.stack([items[pieces], hits, hits - starts[pieces]]))
        return np.hstack(results)
