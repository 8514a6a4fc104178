"""Working on many texts at a time inside a task, as Arrow and NumPy arrays."""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from fraudmart.llm.expressions import null_to_empty

MEGABYTE = 1 << 20


def apply_to_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    returns: str,
    chunk_bytes: int = 4 * MEGABYTE,
) -> Column:
    """The function's value for each text. Null is passed as empty and broken UTF-8 is mended.

    The function sees about ``chunk_bytes`` of whole texts at a time, so its working memory does not
    depend on the session's batch size.
    """

    def in_chunks(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [function(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )
        # Workers outlive their tasks, and would hold on to this memory while they are idle.
        pa.default_memory_pool().release_unused()
        return values

    return arrow_udf(in_chunks, returns)(make_valid_utf8(null_to_empty(text)))


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices that exceed ``chunk_bytes`` by one text at most."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    cuts = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    return (texts[start:stop] for start, stop in pairwise([0, *cuts, len(texts)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of every range, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """The operation over each run of values between two offsets; 0 for an empty run."""
    filled = np.diff(offsets) > 0
    result = np.zeros((len(filled), *values.shape[1:]), values.dtype)
    result[filled] = operation.reduceat(values, offsets[:-1][filled])
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit numbers: the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """The words of many texts. Text n is ``codes[offsets[n]:offsets[n + 1]]`` of ``vocabulary``.

    Most words recur, so whatever is costly is done to the vocabulary and then looked up.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """The runs of characters between ASCII white space."""
        pieces = pc.ascii_split_whitespace(texts)
        filled = pc.binary_length(pieces.values).to_numpy() > 0
        words = pieces.values.filter(filled).dictionary_encode()
        offsets = lengths_to_offsets(filled)[pieces.offsets.to_numpy()]
        return cls(words.dictionary, words.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def folded_vocabulary(self) -> pa.Array:
        """The vocabulary in lower case, with compatibility characters in their plain forms."""
        # Arrow's own normaliser leaves accents apart from their letters.
        lines = "\n".join(self.vocabulary.to_numpy(zero_copy_only=False))
        folded = pa.array([unicodedata.normalize("NFKC", lines).casefold()])
        return pc.split_pattern(folded, "\n").values[: len(self.vocabulary)]

    def respelled(self, spellings: pa.Array) -> "Words":
        """Each vocabulary entry replaced by the words of its spelling, which may be none."""
        parts = self.of(spellings)
        lengths = parts.counts[self.codes]
        codes = parts.codes[ranges(parts.offsets[self.codes], lengths)]
        return Words(parts.vocabulary, codes, lengths_to_offsets(lengths)[self.offsets])

    def total(self, values: np.ndarray) -> np.ndarray:
        """Each text's sum of a value, or a row of values, given for every vocabulary entry."""
        return reduce_segments(np.add, values[self.codes], self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, which is the same in any batch or process."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        known = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
        return known[self.codes]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every run of ``size`` words, and the offsets of each text's runs.

        A text with fewer words is one run, and one without words has none.
        """
        padded = np.insert(self.hashes(), np.repeat(self.offsets[1:], size - 1), 0)
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        starts = self.offsets[:-1] + (size - 1) * np.arange(len(counts))
        return ngram_hashes(padded, size)[ranges(starts, counts)], lengths_to_offsets(
            counts
        )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive hashes, by where the run starts."""
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for place in range(size):
        runs += hashes[place : place + len(runs)]
        runs *= np.uint64(0x9E3779B97F4A7C15)
    return mix64(runs)
