"""A small convolutional text classifier in NumPy.

See Kim, "Convolutional Neural Networks for Sentence Classification" (2014). A word's vector is the sum of the hashed
embeddings of the word and its stems. Filters of several widths slide over the whole text, and only each filter's
largest activations are kept, so a toxic phrase has the same effect regardless of text length. Keeping several maxima
(k-max pooling; Kalchbrenner et al., 2014) distinguishes a single ambiguous word from repeated abuse.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsieve.llm.words import (
    ALPHANUMERIC,
    Words,
    mix64,
    concat_ranges,
    slice_bounds,
    replace_unicode_punctuation,
)

_BLOCK_WORDS = 1 << 13
_LOW_32_MASK = (1 << 32) - 1
# Embedding initialization: the z-score of the Wilson bound, and the initial logit of a perfectly predictive word.
_CONFIDENCE = 3
_EVIDENCE_SCALE = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Model and optimizer hyperparameters.

    Attributes:
        buckets, dimensions: the shape of the embedding table.
        stems: the byte lengths of the word prefixes that get their own embeddings.
        widths, filters: the filter widths in words, and the number of filters per width.
        maxima: the number of activations kept per filter (the k in k-max pooling).
        steps, batch_size, learning_rate: gradient descent settings.
        decay: the per-step weight decay for embeddings, which shrinks uninformative words toward zero.
    """

    buckets: int = 1 << 16
    dimensions: int = 8
    stems: tuple[int, ...] = (4, 6, 8)
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 4
    maxima: int = 3
    steps: int = 500
    batch_size: int = 32
    learning_rate: float = 0.02
    decay: float = 0.002
    seed: int = 0


@dataclass(frozen=True)
class TextCNN:
    """A binary text classifier with hashed embeddings and k-max pooling.

    Attributes:
        stems: see ``TrainingConfig``.
        keys: the hash assigned to each bucket. Colliding hashes get the zero vector instead of an unrelated embedding.
        embeddings: one vector per bucket, followed by the zero vector, which is also used for padding.
        kernels: convolution weights of shape (offset, dimension, filter); zero beyond a filter's width.
        weights, bias: the logistic layer over the pooled activations, with weights of shape (filter, rank).
    """

    stems: tuple[int, ...]
    keys: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        scores = np.zeros(len(texts))
        for start, end in slice_bounds(texts):
            hashes, counts = _extract_features(texts[start:end], self.stems)
            pooled, _ = self._pool(*self._padded(self._rows(hashes), counts))
            scores[start:end] = self._probability(pooled)
        return scores

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes % len(self.keys)).astype(np.int32)
        return np.where(self.keys[buckets] == hashes, buckets, len(self.keys))

    def _padded(
        self, rows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices with padding around each text, and the offset of each text's first window."""
        pad_width = max(len(self.kernels) - 1, 1)
        text_starts = np.cumsum(counts + pad_width) - counts - pad_width
        padded = np.full(
            (len(rows), (counts + pad_width).sum() + len(self.kernels) - 1),
            len(self.keys),
            np.int32,
        )
        padded[:, concat_ranges(text_starts + pad_width, counts)] = rows
        return padded, text_starts

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(feature, axis=0) for feature in rows)

    def _responses(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the first window index and the (filter, window) activations of each block."""
        overlap = len(self.kernels) - 1
        for start in range(0, rows.shape[1] - overlap, _BLOCK_WORDS):
            vectors = self._vectors(rows[:, start : start + _BLOCK_WORDS + overlap])
            size = len(vectors) - overlap
            yield start, sum(
                kernel.T @ vectors[offset : offset + size].T
                for offset, kernel in enumerate(self.kernels)
            )

    def _pool(
        self, rows: np.ndarray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply ReLU and k-max pooling, returning the (text, filter, rank) activations and their window indices.

        Non-negative floats sort like their bit patterns, so an activation and its index are packed into one sort key.
        """
        n_filters, k = self.weights.shape
        top_k = np.zeros((n_filters, len(text_starts), k), np.int64)
        for start, activations in self._responses(rows):
            end = start + activations.shape[1]
            low = np.searchsorted(text_starts, start, "right") - 1
            high = np.searchsorted(text_starts, end)
            packed = np.maximum(
                activations.view(np.int32), 0, dtype=np.int64
            ) << 32 | np.arange(start, end)
            candidates = [top_k[:, low:high]]
            for _ in range(k):
                candidates.append(
                    np.maximum.reduceat(
                        packed, np.maximum(text_starts[low:high] - start, 0), axis=1
                    )
                )
                windows = candidates[-1] & _LOW_32_MASK
                np.put_along_axis(packed, windows - start, windows, axis=1)
            top_k[:, low:high] = -np.sort(-np.dstack(candidates))[:, :, :k]
        top_k = top_k.swapaxes(0, 1)
        return (top_k >> 32).astype(np.int32).view(np.float32), top_k & _LOW_32_MASK

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            0.5 * (np.tensordot(pooled, self.weights) + self.bias)
        )

    def gradients(
        self, examples: Sequence[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the mean log loss gradients for the embeddings, kernels, weights and bias, given hashed examples."""
        counts = np.array([example.shape[1] for example in examples])
        rows, text_starts = self._padded(self._rows(np.hstack(examples)), counts)
        pooled, top_windows = self._pool(rows, text_starts)

        errors = (self._probability(pooled) - labels) / len(labels)
        activation_grad = errors[:, None, None] * self.weights * (pooled > 0)
        window_rows = rows[:, top_windows[..., None] + np.arange(len(self.kernels))]
        vector_grad = np.einsum("tfr,odf->tfrod", activation_grad, self.kernels).astype(
            np.float32
        )
        embedding_grad = np.zeros_like(self.embeddings)
        for feature in window_rows:
            np.add.at(embedding_grad, feature, vector_grad)
        embedding_grad[-1] = 0
        kernel_grad = np.einsum(
            "tfr,tfrod->odf", activation_grad, self._vectors(window_rows)
        )
        return [
            embedding_grad,
            kernel_grad,
            np.tensordot(errors, pooled, 1),
            errors.sum(keepdims=True),
        ]


class _Examples(Sequence):
    """The ``_extract_features`` hashes of each text, dictionary-encoded per slice to use 4 bytes per word."""

    def __init__(self, texts: pa.Array, stems: Sequence[int]):
        self.slices = list(slice_bounds(texts))
        self._texts = []
        for start, end in self.slices:
            hashes, counts = _extract_features(texts[start:end], stems)
            _, first_indices, word_ids = np.unique(
                hashes[0], return_index=True, return_inverse=True
            )
            vocabulary = hashes[:, first_indices]
            self._texts += [
                (vocabulary, ids)
                for ids in np.split(word_ids.astype(np.int32), np.cumsum(counts)[:-1])
            ]

    def __len__(self) -> int:
        return len(self._texts)

    def __getitem__(self, index: int) -> np.ndarray:
        vocabulary, word_ids = self._texts[index]
        return vocabulary.take(word_ids, axis=1)


def fit(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> TextCNN:
    """Train on texts labelled 0 or 1. If either class is missing, every text scores roughly the positive rate."""
    rng = np.random.default_rng(config.seed)
    examples = _Examples(texts, config.stems)

    widths = np.repeat(config.widths, config.filters)
    kernel_mask = (np.arange(widths.max())[:, None] < widths)[:, None, :]
    kernels = rng.normal(0, 0.1, (widths.max(), config.dimensions, len(widths)))
    kernels[:, 0, :] += 1 / widths
    model = TextCNN(
        stems=config.stems,
        keys=np.zeros(config.buckets, np.uint64),
        embeddings=np.zeros((config.buckets + 1, config.dimensions), np.float32),
        kernels=(kernels * kernel_mask).astype(np.float32),
        weights=np.full((len(widths), config.maxima), 1 / len(widths) / config.maxima),
        bias=np.log([(labels.sum() + 0.1) / (len(labels) - labels.sum() + 1)]),
    )
    if not 0 < labels.sum() < len(labels):
        return model
    _initialize_embeddings(model, examples, labels)

    # Use Adam for the dense layers. Embeddings use plain SGD, which limits the update for a word seen only once.
    dense_params = [model.kernels, model.weights, model.bias]
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in dense_params] for _ in range(2)
    )
    batches = np.resize(rng.permutation(len(labels)), (config.steps, config.batch_size))
    for step, batch in enumerate(batches, 1):
        embedding_grad, kernel_grad, *output_grads = model.gradients(
            [examples[i] for i in batch], labels[batch]
        )
        lr = config.learning_rate * min(1, 2 - 2 * step / config.steps)
        model.embeddings[:] = (
            model.embeddings * (1 - config.decay)
            - lr * config.batch_size * embedding_grad
        )
        for param, grad, m, v in zip(
            dense_params,
            [kernel_grad * kernel_mask, *output_grads],
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-3)
    return model


def _extract_features(
    texts: pa.Array, stems: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes (one row for whole words and one per stem length) and each text's word count."""
    words = Words.of(pc.utf8_lower(replace_unicode_punctuation(texts)), ALPHANUMERIC)
    return (
        np.stack(
            [
                words.hashes(),
                *(mix64(words.hashes(length) + length) for length in stems),
            ]
        ),
        words.counts(),
    )


def _count_document_frequencies(
    examples: _Examples, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes with their overall and positive-class document frequencies, counted slice by slice."""
    hashes = np.zeros(0, np.uint64)
    n_docs = np.zeros(0)
    n_positive = np.zeros(0)
    for start, end in examples.slices:
        doc_hashes = [np.unique(examples[i]) for i in range(start, end)]
        is_positive = np.repeat(labels[start:end] != 0, list(map(len, doc_hashes)))
        hashes, inverse = np.unique(
            np.concatenate([hashes, *doc_hashes]), return_inverse=True
        )
        n_docs = np.bincount(inverse, np.append(n_docs, np.ones(len(is_positive))))
        n_positive = np.bincount(inverse, np.append(n_positive, is_positive))
    return hashes, n_docs, n_positive


def _initialize_embeddings(
    model: TextCNN, examples: _Examples, labels: np.ndarray
) -> None:
    """Assign each bucket to its most predictive hash, and set its first dimension from the hash's evidence for label 1.

    Max pooling propagates the gradient to one window per filter. With random initialization that window would be
    arbitrary, and the network would overfit to it. Evidence measures how far the Wilson lower bound of the hash's
    positive rate exceeds the base rate.
    """
    hashes, n_docs, n_positive = _count_document_frequencies(examples, labels)
    z = _CONFIDENCE
    lower = (
        n_positive
        + z * z / 2
        - z * np.sqrt(n_positive * (n_docs - n_positive) / n_docs + z * z / 4)
    ) / (n_docs + z * z)
    base_rate = n_positive.sum() / (n_docs.sum() + 1)
    evidence = np.maximum(lower - base_rate, 0) / (1 - base_rate)

    order = np.lexsort((-n_docs, -evidence))
    buckets, best_indices = np.unique(
        hashes[order] % len(model.keys), return_index=True
    )
    model.keys[buckets] = hashes[order[best_indices]]
    model.embeddings[buckets, 0] = _EVIDENCE_SCALE * evidence[order[best_indices]]
