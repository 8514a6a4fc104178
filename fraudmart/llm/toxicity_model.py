"""Training and scoring for a support vector machine (SVM) that detects toxic sentences.

The kernel between two sentences sums the subsequence kernel over the pairs of their distinct words,
and single words serve as Nystrom landmarks. A sentence's margin is then a sum over its words, so a
batch of texts costs one comparison with the landmarks for each distinct word.

Labels apply to texts, which may be single sentences or whole documents. Every sentence of a clean
text is clean. Sentence labels within a toxic text are inferred during training, as in Andrews et
al., "Support Vector Machines for Multiple-Instance Learning" (2002). The training set is augmented
with obfuscated and truncated forms of the most predictive words, so the model learns word
boundaries.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudmart.llm.batches import Words, lengths_to_offsets, ranges, reduce_segments
from fraudmart.llm.string_kernel import Landmarks, SubsequenceKernel

_MAX_WORD_LETTERS = 64
_SENTENCE_WORDS = 24
_PASSAGE_SENTENCES = 32
_MIN_SPACED_LETTERS = 4
# Clean sentences are trained towards a margin of -1 and toxic ones towards 1.
_SUSPECT_MARGIN = -0.5

_DUPLICATE_NGRAM_WORDS = 4
_CANDIDATES_PER_LANDMARK = 2
_VARIANT_SIMILARITY = 0.1
_PRIOR_TEXTS = 4

_CLEAN_SENTENCES = 3000
_TOXIC_SENTENCES = 6000
_OBFUSCATED_WORDS = 64
_PASSES = 2
_SVM_COST = 1.0
_CALIBRATION_PENALTY = 1e-3
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class Sentences:
    """Texts split into sentences. Text n spans sentences ``offsets[n]`` to ``offsets[n + 1]``."""

    words: Words
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Tokenise texts into alphanumeric words, splitting overlong sentences and words."""
        raw = Words.of(texts)
        normalised = pc.replace_substring_regex(
            raw.folded_vocabulary(), r"[^\pL\pN]+", ""
        )
        encoded = normalised.dictionary_encode()
        words = Words(
            encoded.dictionary, encoded.indices.to_numpy()[raw.codes], raw.offsets
        )

        ends_sentence = pc.match_substring_regex(raw.vocabulary, "[.!?]$").to_numpy(
            zero_copy_only=False
        )
        is_boundary = np.concatenate([[True], ends_sentence[raw.codes]])
        is_boundary[raw.offsets] = True
        positions = np.arange(len(is_boundary))
        words_since_boundary = positions - np.maximum.accumulate(
            positions * is_boundary
        )
        boundaries = np.flatnonzero(words_since_boundary % _SENTENCE_WORDS == 0)
        words = _deduplicate_sentence_words(
            replace(_join_spaced_letters(words), offsets=boundaries)
        )
        return cls(_limit_word_length(words), np.searchsorted(boundaries, raw.offsets))

    @property
    def by_text(self) -> Words:
        return replace(self.words, offsets=self.words.offsets[self.offsets])

    def worst_passage(self, margins: np.ndarray) -> np.ndarray:
        """Estimate each text's maximum number of toxic sentences within a sliding window.

        A sum over the whole text would accumulate false positives in long texts, and a mean would
        let clean padding hide abuse.
        """
        evidence = np.maximum(margins - _SUSPECT_MARGIN, 0) / (1 - _SUSPECT_MARGIN)
        prefix_sums = np.concatenate([[0], np.cumsum(evidence, dtype=float)])
        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        window_ends = np.minimum(
            np.arange(len(margins)) + _PASSAGE_SENTENCES, text_ends
        )
        return reduce_segments(
            np.maximum, prefix_sums[window_ends] - prefix_sums[:-1], self.offsets
        )


def _deduplicate_sentence_words(words: Words) -> Words:
    """Deduplicate words per sentence, so repeated weak matches cannot add up to a toxic margin."""
    pair_keys = words.owners * len(words.vocabulary) + words.codes
    is_first = np.ones(len(pair_keys), bool)
    for lag in range(1, _SENTENCE_WORDS):
        is_first[lag:] &= pair_keys[lag:] != pair_keys[:-lag]
    return Words(
        words.vocabulary,
        words.codes[is_first],
        lengths_to_offsets(is_first)[words.offsets],
    )


def _limit_word_length(words: Words) -> Words:
    """Split overlong words, because subsequences take far more memory than the word itself."""
    if pc.utf8_length(words.vocabulary).to_numpy().max(initial=0) <= _MAX_WORD_LETTERS:
        return words
    chunked = pc.replace_substring_regex(
        words.vocabulary, f".{{{_MAX_WORD_LETTERS}}}", r"\0 "
    )
    return words.respelled(chunked)


def _join_spaced_letters(words: Words) -> Words:
    """Replace the first letter of each spaced-out word ("w o r d") with the joined word."""
    is_letter = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    continues_run = np.concatenate([[False], is_letter]) & np.concatenate(
        [is_letter, [False]]
    )
    continues_run[words.offsets] = False
    starts, ends = np.flatnonzero(np.diff(continues_run)).reshape(-1, 2).T
    lengths = ends - starts + 1
    starts = starts[lengths >= _MIN_SPACED_LETTERS]
    lengths = lengths[lengths >= _MIN_SPACED_LETTERS]

    letters = words.vocabulary.take(words.codes[ranges(starts, lengths)])
    runs = pa.ListArray.from_arrays(lengths_to_offsets(lengths), letters)
    joined = pc.binary_join(runs, pa.scalar("", letters.type))
    codes = words.codes.copy()
    codes[starts] = len(words.vocabulary) + np.arange(len(joined))
    return Words(pa.concat_arrays([words.vocabulary, joined]), codes, words.offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM (landmark ``weights`` and ``bias``) with a logistic calibration."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float = -1.0
    slope: float = 0.0
    intercept: float = -np.inf

    def margins(self, sentences: Sentences) -> np.ndarray:
        words = sentences.words
        return self.bias + words.total(
            self.landmarks.project(words.vocabulary, self.weights)
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score each text from 0 to 1, rounded so it does not vary with the rest of the batch."""
        sentences = Sentences.of(texts)
        evidence = np.log1p(sentences.worst_passage(self.margins(sentences)))
        return pa.array(_sigmoid(self.slope * evidence + self.intercept).round(4))


def fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    kernel: SubsequenceKernel,
    landmark_count: int,
) -> ToxicityModel:
    """Fit to labelled texts. Without words from both classes, the model scores everything 0."""
    is_novel = _is_novel_text(Words.of(texts), is_toxic)
    texts = texts.filter(is_novel)
    is_toxic = is_toxic[is_novel]
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(Landmarks(kernel, pa.array([], pa.string())), np.zeros(0))

    sentences = Sentences.of(texts)
    landmarks, word_margins = _choose_landmarks(
        sentences.by_text, is_toxic, kernel, landmark_count
    )
    margins = reduce_segments(
        np.maximum, word_margins[sentences.words.codes], sentences.words.offsets
    )
    toxic_words = np.argsort(-word_margins, kind="stable")[:_OBFUSCATED_WORDS]
    toxic_words = sentences.words.vocabulary.take(
        toxic_words[word_margins[toxic_words] > _SUSPECT_MARGIN]
    )
    variants, variant_labels = _generate_spelling_variants(toxic_words)
    clean_variants = variants.filter(variant_labels < 0).cast(landmarks.words.type)
    landmarks = replace(
        landmarks, words=pa.concat_arrays([landmarks.words, clean_variants]).unique()
    )
    whitening = landmarks.whitening()
    variant_features = landmarks.project(variants, whitening)
    clean_ids = np.zeros(0, int)
    for _ in range(_PASSES):
        toxic_ids, new_clean_ids = _label_sentences(sentences, is_toxic, margins)
        clean_ids = np.union1d(clean_ids, new_clean_ids)
        features = _compute_nystrom_features(
            sentences.words,
            np.concatenate([toxic_ids, clean_ids]),
            landmarks,
            whitening,
        )
        labels = np.repeat(np.float32([1, -1]), [len(toxic_ids), len(clean_ids)])
        weights, bias = _fit_svm(
            np.r_[features, variant_features], np.r_[labels, variant_labels]
        )
        # Cap the bias so a sentence matching no landmark is never flagged, even with few examples.
        model = ToxicityModel(
            landmarks, whitening @ weights, min(bias, _SUSPECT_MARGIN)
        )
        margins = model.margins(sentences)
    slope, intercept = _calibrate(np.log1p(sentences.worst_passage(margins)), is_toxic)
    return replace(model, slope=slope, intercept=intercept)


def _generate_spelling_variants(toxic_words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return variants and labels: 1 for a word with a character inserted, -1 for its first half."""
    words = toxic_words.to_pylist()
    obfuscated = [
        f"{word[:n]}_{word[n:]}" for word in words for n in range(1, len(word))
    ]
    prefixes = sorted(
        {word[: (len(word) + 1) // 2] for word in words}.difference(words)
    )
    labels = np.repeat(np.float32([1, -1]), [len(obfuscated), len(prefixes)])
    return pa.array(obfuscated + prefixes, pa.string()), labels


def _is_novel_text(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Flag texts whose shingles are mostly new to their class.

    Near-duplicates would make every word of the repeated text look predictive.
    """
    shingles, offsets = words.shingles(_DUPLICATE_NGRAM_WORDS)
    shingles += np.repeat(is_toxic, np.diff(offsets))
    is_first = np.zeros(len(shingles))
    is_first[np.unique(shingles, return_index=True)[1]] = 1
    return reduce_segments(np.add, is_first, offsets) > np.diff(offsets) / 2


def _choose_landmarks(
    words: Words, is_toxic: np.ndarray, kernel: SubsequenceKernel, count: int
) -> tuple[Landmarks, np.ndarray]:
    """Select the words most specific to toxic texts, plus similarly spelled clean words.

    Also returns an initial margin estimate for each vocabulary entry.
    """
    vocabulary = words.vocabulary
    vocab_size = len(words.vocabulary)
    pair_keys = np.sort(words.owners * vocab_size + words.codes)
    text_ids, codes = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) != 0], vocab_size
    )
    doc_freq = np.bincount(codes, minlength=vocab_size)
    toxic_doc_freq = np.bincount(codes[is_toxic[text_ids]], minlength=vocab_size)
    base_rate = toxic_doc_freq.sum() / doc_freq.sum()

    def compute_purity(toxic: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Return smoothed purity: 0 at the base rate, nearing 1 for many texts, all toxic."""
        return (toxic - base_rate * total) / (
            (1 - base_rate) * (total + _PRIOR_TEXTS / (1 - base_rate))
        )

    word_purity = compute_purity(toxic_doc_freq, doc_freq)
    candidates = np.argsort(-word_purity, kind="stable")[
        : _CANDIDATES_PER_LANDMARK * count
    ]
    # Individual spellings of a toxic word are rare, so pool the counts of similar words.
    counts = np.stack([toxic_doc_freq, doc_freq]).astype(np.float32)
    pooled_counts = np.zeros((2, len(candidates)))
    similarity = np.zeros(vocab_size)
    offset = 0
    for block in Landmarks(kernel, vocabulary.take(candidates)).similarities(
        vocabulary
    ):
        rows = slice(offset, offset := offset + len(block))
        block *= block > _VARIANT_SIMILARITY
        pooled_counts += counts[:, rows] @ block
        similarity[rows] = block @ word_purity[candidates].astype(np.float32) ** 2
    word_scores = np.zeros(vocab_size)
    word_scores[candidates] = np.maximum(
        word_purity[candidates], compute_purity(*pooled_counts)
    )

    toxic_codes = np.argsort(-word_scores, kind="stable")[: count - count // 4]
    similar_clean_codes = np.argsort(
        -similarity * np.log1p(doc_freq - toxic_doc_freq), kind="stable"
    )[: count // 4]
    landmarks = Landmarks(
        kernel, vocabulary.take(np.union1d(toxic_codes, similar_clean_codes))
    )
    return landmarks, word_scores - word_scores.max() / 2 + _SUSPECT_MARGIN


def _label_sentences(
    sentences: Sentences, is_toxic: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the toxic and clean sentences to train on.

    Each toxic text contributes at least one sentence. The clean set combines hard negatives with
    an evenly spaced sample.
    """
    counts = np.diff(sentences.offsets)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    top_per_text = np.lexsort((margins, text_ids))[sentences.offsets[1:][is_toxic] - 1]
    above_threshold = np.flatnonzero(is_toxic[text_ids] & (margins > _SUSPECT_MARGIN))
    clean_ids = np.flatnonzero(~is_toxic[text_ids])
    hard_negatives = clean_ids[
        np.argsort(-margins[clean_ids], kind="stable")[:_CLEAN_SENTENCES]
    ]
    return (
        np.union1d(top_per_text, _sample_evenly(above_threshold, _TOXIC_SENTENCES)),
        np.union1d(hard_negatives, _sample_evenly(clean_ids, _CLEAN_SENTENCES)),
    )


def _sample_evenly(items: np.ndarray, max_samples: int) -> np.ndarray:
    return items[:: len(items) // max_samples + 1]


def _compute_nystrom_features(
    words: Words, sentence_ids: np.ndarray, landmarks: Landmarks, whitening: np.ndarray
) -> np.ndarray:
    """Compute the Nystrom features of the selected sentences in batches."""
    feature_batches = []
    for batch in np.array_split(sentence_ids, len(sentence_ids) // 1000 + 1):
        counts = words.counts[batch]
        positions = ranges(words.offsets[batch], counts)
        unique_codes, codes = np.unique(words.codes[positions], return_inverse=True)
        batch_words = Words(
            words.vocabulary.take(unique_codes), codes, lengths_to_offsets(counts)
        )
        feature_batches.append(
            batch_words.total(landmarks.project(batch_words.vocabulary, whitening))
        )
    return np.concatenate(feature_batches)


def _fit_svm(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Minimise the squared hinge loss by Newton's method on the current support vectors."""
    design_matrix = np.column_stack([features, np.ones(len(features), features.dtype)])
    penalty = np.diag([1.0] * features.shape[1] + [1e-6]) / (2 * _SVM_COST)
    is_support = np.ones(len(design_matrix), bool)
    for _ in range(_NEWTON_STEPS):
        support = design_matrix[is_support]
        solution = np.linalg.solve(
            support.T @ support + penalty, support.T @ labels[is_support]
        )
        was_support = is_support
        is_support = labels * (design_matrix @ solution) < 1
        if not is_support.any() or np.array_equal(was_support, is_support):
            break
    return solution[:-1], float(solution[-1])


def _calibrate(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with balanced class weights and return the slope and intercept."""
    design_matrix = np.column_stack([evidence, np.ones(len(evidence))])
    class_sizes = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    targets = np.where(is_toxic, class_sizes + 1, 1) / (class_sizes + 2)
    penalty = _CALIBRATION_PENALTY * np.eye(2)
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ ((probs - targets) / class_sizes) + penalty @ coefficients
        )
        hessian = (
            design_matrix.T * (probs * (1 - probs) / class_sizes)
        ) @ design_matrix + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
