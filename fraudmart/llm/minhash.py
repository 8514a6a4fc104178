"""b-bit MinHash signatures of word shingles (Li and König, "b-Bit Minwise Hashing", 2010)."""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import bit_count

from fraudmart.llm.batches import (
    MEGABYTE,
    Words,
    apply_to_texts,
    lengths_to_offsets,
    mix64,
)

_WORD_BITS = 64
# Maximum probability that the similarity estimate rejects a pair exactly at the threshold.
_SCREEN_FALSE_NEGATIVE_RATE = 1e-7


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and signature computation for near-duplicate detection.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. The ``permutations`` min-hashes are split into LSH bands of
    ``band_rows`` each, and the low ``bits`` of each min-hash form the packed signature. With the
    defaults, the probability of sharing no band is about 1e-6 for a pair exactly at the threshold
    and 2e-9 at 80% similarity. A lower threshold needs fewer rows per band; see ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 75
    permutations: int = 256
    band_rows: int = 5
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            self.permutations % _WORD_BITS
            or not 1 <= self.band_rows <= self.permutations <= 1024
        ):
            raise ValueError(
                "Permutations must be a multiple of 64 up to 1024, and fill a band"
            )
        if not (
            0 < self.percent <= 100 and 1 <= self.bits <= 32 and self.shingle_words >= 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        return self.permutations // self.band_rows

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity shares no LSH band."""
        return (1 - similarity**self.band_rows) ** self.bands

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of ``n_shingles``, shingle-set ``digest``, ``signature`` and ``bands``."""
        schema = "n_shingles bigint, digest binary, signature array<bigint>, bands array<bigint>"
        return apply_to_texts(self._sketches, text, schema, MEGABYTE)

    def shingle_set(self, text: Column | str) -> Column:
        """Return the sorted, distinct 64-bit shingle hashes of the ASCII-lowercased text."""
        return apply_to_texts(self._shingle_sets, text, "array<bigint>")

    def estimate(self, signature: Column, other: Column) -> Column:
        """Estimate the Jaccard similarity from two packed signatures."""
        mismatch_masks = (
            reduce(
                Column.bitwiseOR,
                (signature[i].bitwiseXOR(other[i]) for i in word_indices),
            )
            for word_indices in self._planes()
        )
        return self._corrected(sum(map(bit_count, mismatch_masks)))

    def estimates(self, signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the pairwise ``estimate`` matrix between ``signatures`` and ``others``."""
        mismatches = np.zeros((len(signatures), len(others)), np.int16)
        for word_indices in self._planes():
            mismatch_masks = (
                signatures[:, i, None] ^ others[:, i] for i in word_indices
            )
            mismatches += np.bitwise_count(
                reduce(np.bitwise_or, mismatch_masks).view(np.uint64)
            )
        return self._corrected(mismatches)

    def least_estimate(self) -> float:
        """Return the minimum estimate that warrants exact verification, from the binomial CDF."""
        trials = self.permutations
        p_mismatch = (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        cdf = accumulate(
            comb(trials, n) * p_mismatch**n * (1 - p_mismatch) ** (trials - n)
            for n in range(trials + 1)
        )
        max_mismatches = next(
            n for n, prob in enumerate(cdf) if prob >= 1 - _SCREEN_FALSE_NEGATIVE_RATE
        )
        return self._corrected(max_mismatches + 0.5)

    def is_link(self, intersection_size, size, other_size):
        """Check whether exact Jaccard similarity meets the threshold. Accepts columns or arrays."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def _corrected(self, mismatches):
        """Convert a mismatch count to a similarity, correcting for random low-bit collisions."""
        return 1 - mismatches / (self.permutations * (1 - 2.0**-self.bits))

    def _planes(self) -> list[range]:
        """Return the signature word indices, one per bit plane, for each group of 64 min-hashes."""
        words_per_plane = self.permutations // _WORD_BITS
        return [
            range(start, words_per_plane * self.bits, words_per_plane)
            for start in range(words_per_plane)
        ]

    def _shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        hashes, offsets = Words.of(pc.ascii_lower(texts)).shingles(self.shingle_words)
        hashes = hashes.view(np.int64)
        is_first = np.ones(len(hashes), bool)
        for start, stop in pairwise(offsets):
            doc_hashes = hashes[start:stop]
            doc_hashes.sort()
            is_first[start + 1 : stop] = doc_hashes[1:] != doc_hashes[:-1]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_first)[offsets], hashes[is_first]
        )

    def _sketches(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = self._shingle_sets(texts)
        hashes = shingle_sets.values.to_numpy()
        offsets = shingle_sets.offsets.to_numpy()
        min_hashes = self._minima(hashes, offsets)
        bit_planes = [
            np.packbits((min_hashes >> bit) & 1 == 1, axis=1)
            for bit in range(self.bits)
        ]
        banded = min_hashes[:, : self.bands * self.band_rows].reshape(
            -1, self.bands, self.band_rows
        )
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(offsets)
        ]
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(offsets), pa.int64()),
                pa.array(digests, pa.binary()),
                _to_list_array(np.hstack(bit_planes)),
                _to_list_array(banded.sum(axis=2)),
            ],
            ["n_shingles", "digest", "signature", "bands"],
        )

    def _minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a row of min-hashes per set, rehashed with per-index salts to randomize all bits."""
        salts = mix64(
            np.arange(1, self.permutations + 1, dtype=np.uint64) + (self.seed << 16)
        )
        non_empty = np.diff(offsets) > 0
        values = hashes.astype(np.uint32) | 1
        starts = offsets[:-1][non_empty].astype(np.intp)
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(non_empty), self.permutations), np.uint64)
        for i, multiplier in enumerate(salts.astype(np.uint32) | 1):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[non_empty, i] = np.minimum.reduceat(permuted, starts)
        return mix64(min_hashes + salts)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    words = np.ascontiguousarray(matrix).view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(len(words) + 1) * words.shape[1], words.ravel()
    )
