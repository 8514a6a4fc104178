"""A gap-weighted subsequence kernel on words, and its Nyström features.

Words are similar if they share character subsequences, with gaps reducing a subsequence's weight
(Lodhi et al., "Text Classification using String Kernels", 2002). A word with an inserted, doubled
or masked character therefore stays close to the original. Short words have few subsequences, so
the kernel is also jittered (DeCoste and Schölkopf, "Training Invariant Support Vector
Machines", 2002): a landmark with one extra interior character is treated as that landmark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudmart.llm.batches import iter_chunks, lengths_to_offsets, ranges

_FEATURE_BITS = 20
_GAP_BITS = 4
_LEAD_BITS = 3
_WEIGHT_BITS = _GAP_BITS + _LEAD_BITS
_CHUNK_BYTES = 4000
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_RADIX = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_RADIX = np.uint64(pow(int(_RADIX), -1, 1 << 64))


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity of two words' weighted subsequence counts, raised to ``degree``.

    Subsequences have ``order`` characters, counting each word boundary as one. They may skip up to
    ``max_gap`` characters in total, and each skip multiplies the weight by ``decay``. Each character
    before the subsequence, up to seven, multiplies it by ``lead_decay``, so that stems weigh more
    than suffixes.
    """

    order: int = 4
    max_gap: int = 1
    decay: float = 0.8
    degree: int = 2
    lead_decay: float = 0.75

    def subsequences(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words as sparse unit vectors in COO form: word index, feature hash and weight."""
        padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
        chars, word_ids, positions = _extract_code_points(padded)
        leads = np.minimum(positions, (1 << _LEAD_BITS) - 1)
        base_bits = (word_ids << (_FEATURE_BITS + _WEIGHT_BITS)) | (leads << _GAP_BITS)

        # Pack word, subsequence, lead and gap into one integer so a single sort groups duplicates.
        packed = []
        for steps in combinations(range(1, self.order + self.max_gap), self.order - 1):
            span = steps[-1]
            hashes = chars[:-span] * _GOLDEN_RATIO
            for step in steps:
                hashes = (
                    hashes ^ (hashes >> 15) ^ chars[step:][: len(hashes)]
                ) * _GOLDEN_RATIO
            entries = (hashes >> (32 - _FEATURE_BITS) << _WEIGHT_BITS) | (
                span + 1 - self.order
            )
            packed.append(
                (base_bits[:-span] | entries)[word_ids[:-span] == word_ids[span:]]
            )
        packed = np.sort(np.concatenate(packed))

        keys = packed >> _WEIGHT_BITS
        is_first = np.diff(keys, prepend=-1) != 0
        lead, gap = np.divmod(np.arange(1 << _WEIGHT_BITS), 1 << _GAP_BITS)
        decays = self.lead_decay**lead * self.decay**gap
        weights = np.bincount(
            np.cumsum(is_first) - 1, decays[packed & (len(decays) - 1)]
        )
        keys = keys[is_first]
        rows = keys >> _FEATURE_BITS
        norms = np.sqrt(np.bincount(rows, weights**2))
        return (
            rows,
            keys & ((1 << _FEATURE_BITS) - 1),
            (weights / norms[rows]).astype(np.float32),
        )


@dataclass(frozen=True)
class Landmarks:
    """A small set of reference words used to approximate the full kernel matrix."""

    kernel: SubsequenceKernel
    words: pa.Array

    def similarities(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in blocks of consecutive rows."""
        landmarks, features, weights = self.kernel.subsequences(self.words)
        feature_order = np.argsort(features)
        landmarks = landmarks[feature_order]
        weights = weights[feature_order]
        counts = np.bincount(features, minlength=1 << _FEATURE_BITS).astype(np.int16)
        offsets = lengths_to_offsets(counts)
        is_known = counts > 0

        for block in iter_chunks(words, _CHUNK_BYTES):
            rows, features, block_weights = self.kernel.subsequences(block)
            shared = np.flatnonzero(is_known[features])
            repeats = counts[features[shared]]
            entries = ranges(offsets[features[shared]], repeats)
            cosines = np.zeros((len(block), len(self.words)), np.float32)
            np.add.at(
                cosines.ravel(),
                np.repeat(rows[shared] * len(self.words), repeats) + landmarks[entries],
                np.repeat(block_weights[shared], repeats) * weights[entries],
            )
            cosines **= self.kernel.degree
            yield cosines

    def project(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Multiply the words' similarities by a vector or matrix with one row per landmark.

        A landmark variant (see ``hidden_in``) gets that landmark's result, decayed for one gap.
        """
        variant_ids, landmark_ids = self.hidden_in(words)
        all_words = pa.concat_arrays([words, self.words.cast(words.type)])
        results = np.concatenate(
            [block @ coefficients for block in self.similarities(all_words)]
        )
        results[variant_ids] = self.kernel.decay * results[len(words) + landmark_ids]
        return results[: len(words)]

    def hidden_in(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Find non-landmark words that match a landmark after deleting one interior character.

        Returns the word indices and the corresponding landmark indices.
        """
        known = _spelling_hashes(self.words)[0]
        hashes, deletion_hashes, word_ids = _spelling_hashes(words)
        prefilter = np.zeros(1 << _FEATURE_BITS, bool)
        prefilter[known >> (64 - _FEATURE_BITS)] = True
        hits = np.flatnonzero(prefilter[deletion_hashes >> (64 - _FEATURE_BITS)])
        hits = hits[
            np.isin(deletion_hashes[hits], known)
            & ~np.isin(hashes[word_ids[hits]], known)
        ]
        variants, first = np.unique(word_ids[hits], return_index=True)
        order = np.argsort(known)
        return (
            variants,
            order[np.searchsorted(known, deletion_hashes[hits[first]], sorter=order)],
        )

    def whitening(self) -> np.ndarray:
        """Return the projection to Nyström features, whose dot products approximate the kernel."""
        gram = np.concatenate(list(self.similarities(self.words))).astype(np.float64)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        is_positive = eigenvalues > 1e-6
        return (
            eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])
        ).astype(np.float32)


def _extract_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each character's code point, word index and position within the word."""
    joined = "".join(words.to_numpy(zero_copy_only=False))
    sizes = pc.utf8_length(words).to_numpy()
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return (
        chars,
        np.repeat(np.arange(len(words)), sizes),
        ranges(np.zeros_like(sizes), sizes),
    )


def _spelling_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute polynomial hashes of words and their variants with one interior character deleted.

    Returns the word hashes, the variant hashes and each variant's word index.
    """
    chars, word_ids, positions = _extract_code_points(words)
    powers = np.cumprod(np.full(positions.max(initial=0) + 1, _RADIX))
    sums = np.insert(np.cumsum(chars * powers[positions]), 0, 0)
    bounds = lengths_to_offsets(np.bincount(word_ids, minlength=len(words)))
    inner = np.flatnonzero((positions[:-1] > 0) & (positions[1:] > 0))
    word_ids = word_ids[inner]
    left = sums[inner] - sums[bounds[word_ids]]
    right = sums[bounds[word_ids + 1]] - sums[inner + 1]
    return np.diff(sums[bounds]), left + right * _INVERSE_RADIX, word_ids
