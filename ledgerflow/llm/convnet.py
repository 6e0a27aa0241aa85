"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

Each word vector concatenates three embedding rows, indexed by two hashes of the word and one of its stem, so a single
hash collision doesn't make two words indistinguishable. Filters of several widths are convolved over the whole text,
followed by global max pooling and a logistic output layer.
"""

from dataclasses import dataclass
from io import BytesIO
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerflow.llm.label_model import sigmoid
from ledgerflow.llm.text_blocks import (
    TextBlock,
    sizes_to_bounds,
    build_byte_mask,
    iter_slices,
)

WIDTHS = (1, 2, 3)
FILTERS = 8
HASHES = 3
BUCKETS = 1 << 19
ROW_SIZE = 4
STEM_CHARS = 6

_IS_WORD_BYTE = (
    build_byte_mask(b"0123456789")
    | build_byte_mask(range(0x61, 0x7B))
    | build_byte_mask(range(0x80, 0x100))
)
# Pad the end of each text so that no window spans two texts and an empty text still has a window.
_PADDING = max(WIDTHS)
_PADDING_INDEX = HASHES * BUCKETS
_TAP_OFFSETS = sizes_to_bounds(WIDTHS)[:-1]

_BATCH_SIZE = 32
_MIN_STEPS = 400
_DENSE_RATE, _EMBEDDING_RATE = 0.01, 0.05
# Dropout is per embedding row, not per word: dropping a text's only predictive word would overfit to the rest.
_ROW_DROPOUT = 0.1
_FOLDS = 5
_EVIDENCE_STEPS = 8
# Noisy-OR smoothing: negative pseudo-count per feature, and leak probability (share of labels no feature explains).
_DOUBT, _UNEXPLAINED = 2.0, 0.01


@dataclass(frozen=True)
class HashedTexts:
    """Padded sequences of ``words`` delimited by ``bounds``. Each word indexes ``rows``, its embedding indices."""

    rows: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBlock) -> "HashedTexts":
        """Tokenize and hash texts. Words are lowercased runs of letters and digits in any script."""
        lowercased = pc.utf8_lower(texts.arrow().view(pa.large_string()))
        normalized = pc.replace_substring_regex(
            lowercased, r"[^\x00-\x7f\pL\pM\pN]+", " "
        )
        words, bounds = TextBlock.of(normalized).runs(_IS_WORD_BYTE)
        dict_encoded = words.arrow().view(pa.large_string()).dictionary_encode()
        stems = pc.utf8_slice_codeunits(dict_encoded.dictionary, 0, STEM_CHARS)
        vocabulary = TextBlock.of(dict_encoded.dictionary).values()

        feature_ids = np.full((len(vocabulary) + 1, HASHES), _PADDING_INDEX, np.int32)
        for seed, keys in enumerate(
            [vocabulary, vocabulary, TextBlock.of(stems).values()]
        ):
            hashes = np.fromiter(
                map(xxhash.xxh32_intdigest, keys, repeat(seed)), np.int64, len(keys)
            )
            feature_ids[:-1, seed] = hashes % BUCKETS + seed * BUCKETS
        padded = np.insert(
            dict_encoded.indices.to_numpy(),
            np.repeat(bounds[1:], _PADDING),
            len(vocabulary),
        )
        return cls(feature_ids, padded, bounds + _PADDING * np.arange(len(bounds)))

    @classmethod
    def joined(cls, texts: list[np.ndarray]) -> "HashedTexts":
        """Concatenate per-text embedding indices into one batch. Inverse of ``split``."""
        feature_ids = np.concatenate(texts)
        return cls(
            feature_ids,
            np.arange(len(feature_ids)),
            sizes_to_bounds([len(text) for text in texts]),
        )

    def split(self) -> list[np.ndarray]:
        """Return one array per text, holding the embedding indices of its words."""
        return np.split(self.rows[self.words], self.bounds[1:-1])


@dataclass(frozen=True)
class ConvNet:
    """Classifier weights. ``taps`` holds one matrix per kernel position for each filter width."""

    embeddings: np.ndarray
    taps: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    @classmethod
    def train(
        cls, texts: TextBlock, labels: np.ndarray, epochs: int = 2, seed: int = 0
    ) -> "ConvNet":
        """Fit all weights by backpropagation. An empty training set gives a model that scores every text low."""
        rng = np.random.default_rng(seed)
        samples = [
            feature_ids
            for text_slice in iter_slices(texts.bounds)
            for feature_ids in HashedTexts.of(texts[text_slice]).split()
        ]
        # Drop near-duplicates, which would make the rare words they share look predictive.
        unique_indices = list(
            {
                (_compute_minhash_signature(feature_ids), label): i
                for i, (feature_ids, label) in enumerate(zip(samples, labels))
            }.values()
        )
        samples, labels = [samples[i] for i in unique_indices], labels[
            unique_indices
        ].astype(np.float32)

        model = cls._untrained(rng)
        folds = [
            fold
            for fold in np.array_split(rng.permutation(len(samples)), _FOLDS)
            if len(fold)
        ]
        sample_features = [
            np.unique(feature_ids[:-_PADDING]) for feature_ids in samples
        ]
        # Use out-of-fold estimates so that a text's own label doesn't leak into the features the filters train on.
        out_of_fold_probs = [
            _estimate_feature_probabilities(
                sample_features, labels, np.setdiff1d(np.arange(len(samples)), fold)
            )
            for fold in folds
        ]
        dense_optimizer = _Adam(
            [model.taps, model.biases, model.output, model.intercept]
        )
        sparse_optimizer = _RowAdagrad(model.embeddings)
        steps_per_epoch = sum(ceil(len(fold) / _BATCH_SIZE) for fold in folds)
        for _ in range(max(epochs, _MIN_STEPS // max(steps_per_epoch, 1))):
            for fold, feature_probs in zip(folds, out_of_fold_probs, strict=True):
                model.embeddings[:, 0] = feature_probs
                for batch_indices in np.array_split(
                    rng.permutation(fold), ceil(len(fold) / _BATCH_SIZE)
                ):
                    batch = HashedTexts.joined([samples[i] for i in batch_indices])
                    batch.rows[rng.random(batch.rows.shape) < _ROW_DROPOUT] = (
                        _PADDING_INDEX
                    )
                    *dense_grads, sparse_grads = model.gradients(
                        batch, labels[batch_indices]
                    )
                    dense_optimizer.step(dense_grads)
                    sparse_optimizer.step(*sparse_grads)
        model.embeddings[:, 0] = _estimate_feature_probabilities(
            sample_features, labels, np.arange(len(samples))
        )
        return model

    def to_bytes(self) -> bytes:
        """Serialize the weights to at most 7 MB, quantizing each embedding dimension to 255 levels."""
        scales = np.abs(self.embeddings).max(axis=0).clip(min=1e-6) / 127
        quantized = np.rint(self.embeddings / scales).astype(np.int8)
        buffer = BytesIO()
        np.savez_compressed(
            buffer, **vars(self) | {"embeddings": quantized, "steps": scales}
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "ConvNet":
        arrays = dict(np.load(BytesIO(content)))
        arrays["embeddings"] = arrays["embeddings"] * arrays.pop("steps")
        return cls(**arrays)

    def scores(self, texts: HashedTexts) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        pooled = np.maximum.reduceat(self._convolve(texts), texts.bounds[:-1], axis=1).T
        return sigmoid(
            np.maximum(pooled + self.biases, 0).astype(float) @ self.output
            + self.intercept
        )

    def gradients(self, texts: HashedTexts, labels: np.ndarray) -> tuple:
        """Return the mean log loss gradients for the taps, biases, output, intercept and the embedding rows used."""
        feature_maps = self._convolve(texts)
        starts, ends = texts.bounds[:-1], texts.bounds[1:]
        max_positions = np.array(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in zip(starts, ends)
            ]
        )
        hidden = np.maximum(
            feature_maps[np.arange(len(feature_maps)), max_positions] + self.biases, 0
        )
        grad_logits = (sigmoid(hidden @ self.output + self.intercept) - labels) / len(
            labels
        )
        grad_hidden = grad_logits[:, None] * self.output * (hidden > 0)

        grad_taps = np.zeros_like(self.taps)
        row_indices = []
        grad_rows = []
        for tap, filters, offset in _get_tap_layout():
            feature_ids = texts.rows[texts.words[max_positions[:, filters] + offset]]
            vectors = self.embeddings[feature_ids].reshape(len(labels), FILTERS, -1)
            grad_taps[tap] = np.einsum("tf,tfd->fd", grad_hidden[:, filters], vectors)
            row_indices.append(feature_ids.ravel())
            grad_rows.append(
                (grad_hidden[:, filters, None] * self.taps[tap]).reshape(-1, ROW_SIZE)
            )
        grad_embeddings = np.concatenate(row_indices), np.concatenate(grad_rows)
        return (
            grad_taps,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
            grad_embeddings,
        )

    def _convolve(self, texts: HashedTexts) -> np.ndarray:
        """Apply every filter to the window starting at each word. Each distinct word is projected once per tap."""
        vectors = (
            self.embeddings.take(texts.rows, axis=0).reshape(len(texts.rows), -1).T
        )
        feature_maps = np.zeros((len(self.biases), len(texts.words)), self.taps.dtype)
        for tap, filters, offset in _get_tap_layout():
            feature_maps[filters, : len(texts.words) - offset] += (
                self.taps[tap] @ vectors
            ).take(texts.words[offset:], 1)
        for group, width in enumerate(WIDTHS):
            out_of_bounds = (texts.bounds[1:, None] - np.arange(1, width)).ravel()
            feature_maps[group * FILTERS : (group + 1) * FILTERS, out_of_bounds] = (
                -np.inf
            )
        return feature_maps

    @classmethod
    def _untrained(cls, rng: np.random.Generator) -> "ConvNet":
        """Initialize small random weights, with the first filter of each width set to sum the noisy-OR estimates."""
        embeddings = 0.02 * rng.standard_normal(
            (_PADDING_INDEX + 1, ROW_SIZE), np.float32
        )
        embeddings[_PADDING_INDEX] = 0
        taps = 0.2 * rng.standard_normal(
            (sum(WIDTHS), FILTERS, HASHES * ROW_SIZE), np.float32
        )
        output = 0.2 * np.abs(rng.standard_normal(len(WIDTHS) * FILTERS, np.float32))
        taps[:, 0, ::ROW_SIZE] = 1
        output[::FILTERS] = 1
        return cls(
            embeddings, taps, np.zeros_like(output), output, np.array([-3], np.float32)
        )


class _Adam:
    def __init__(self, weights: list[np.ndarray]):
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        learning_rate = (
            _DENSE_RATE * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (weights, first_moment, second_moment), gradient in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)


class _RowAdagrad:
    def __init__(self, embeddings: np.ndarray):
        self._embeddings = embeddings
        self._squares = np.full(len(embeddings), 1e-3, np.float32)

    def step(self, row_indices: np.ndarray, gradients: np.ndarray) -> None:
        np.add.at(self._squares, row_indices, (gradients**2).mean(axis=1))
        np.subtract.at(
            self._embeddings,
            row_indices,
            _EMBEDDING_RATE * gradients / np.sqrt(self._squares[row_indices, None]),
        )
        self._embeddings[_PADDING_INDEX] = 0


def _get_tap_layout() -> list[tuple[int, slice, int]]:
    """Return the index, filter slice and offset within the window for each matrix in ``taps``."""
    return [
        (
            _TAP_OFFSETS[group] + offset,
            slice(group * FILTERS, (group + 1) * FILTERS),
            offset,
        )
        for group, width in enumerate(WIDTHS)
        for offset in range(width)
    ]


def _compute_minhash_signature(feature_ids: np.ndarray) -> bytes:
    """Return a text's three smallest bigram hashes. Near-duplicates usually have the same signature."""
    bigram_hashes = (
        feature_ids[:-1, 0].astype(np.uint64) * _PADDING_INDEX
        + feature_ids[1:, 1].astype(np.uint64)
    ) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(bigram_hashes)[:3].tobytes()


def _estimate_feature_probabilities(
    sample_features: list[np.ndarray], labels: np.ndarray, sample_indices: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each feature alone makes a text positive, and return its square root.

    Max pooling passes gradients to only a few words per text, so a randomly initialized model seldom learns a rare
    predictive word. This noisy-OR estimate, fitted on the given samples, initializes one dimension of each embedding
    row. Each EM iteration distributes credit for a positive text among its features, which down-weights words that
    merely co-occur with predictive ones.
    """
    positive_samples = [sample_features[i] for i in sample_indices if labels[i]]
    doc_counts = np.full(_PADDING_INDEX + 1, _DOUBT, np.float32)
    for i in sample_indices:
        doc_counts[sample_features[i]] += 1
    probs = np.full_like(doc_counts, _UNEXPLAINED)
    for _ in range(_EVIDENCE_STEPS):
        credit = np.zeros_like(doc_counts)
        for feature_ids in positive_samples:
            np.add.at(
                credit,
                feature_ids,
                1 / (1 + _UNEXPLAINED - (1 - probs.take(feature_ids)).prod()),
            )
        probs *= credit / doc_counts
    return np.sqrt(probs)
