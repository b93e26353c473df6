"""A small byte-level convolutional network.

A text is split into overlapping chunks. Each chunk goes through a byte embedding, a 1D convolution and global max
pooling. A hidden layer maps the pooled features to the chunk's logit, and the sigmoid of the mean logit over
all chunks is the text's probability.

The filters are too narrow to detect repetition, so a byte that starts an n-gram seen earlier in the same chunk
is replaced with a special repeat token.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.hashing import combine_hashes, hash_byte_ngrams

CHUNK_BYTES = 256

# Chunks overlap by more than the filter width, so every convolution window is fully contained in some chunk.
_STRIDE = 240
_FILTER_WIDTH = 5
_EMBEDDING_SIZE = 8
_FILTERS = 32
_HIDDEN_UNITS = 16

# Special tokens: padding for texts shorter than a chunk, and a marker for the start of a repeated n-gram.
_PADDING, _REPEAT = 256, 257
_REPEAT_BYTES = 12

# Inference batch size, small enough for the activations to fit in a CPU core's cache.
_CHUNKS_PER_BATCH = 32

# Texts sampled per class, and chunks sampled per text, in each training step.
_TEXTS_PER_CLASS, _CHUNKS_PER_TEXT = 24, 2
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.02
_ADAM_BETAS = (0.9, 0.99)


class Network(NamedTuple):
    """Model weights and forward pass."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, text: bytes) -> float:
        """Return the probability that the full text belongs to class 1."""
        all_chunks = _sliding_chunks(text)
        starts = chunk_starts(len(text))
        logit_sum = 0.0
        for offset in range(0, len(starts), _CHUNKS_PER_BATCH):
            _, feature_maps = self.convolved(
                all_chunks[starts[offset : offset + _CHUNKS_PER_BATCH]]
            )
            logit_sum += float(self.judged(feature_maps.max(axis=0))[1].sum())
        return float(_sigmoid(logit_sum / len(starts)))

    def convolved(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token windows and convolution feature maps, both indexed by position and chunk."""
        windows = sliding_window_view(_mark_repeats(chunks).T, _FILTER_WIDTH, axis=0)
        embedded = self.embedding.take(windows, axis=0).reshape(-1, len(self.filters))
        return windows, (embedded @ self.filters).reshape(*windows.shape[:2], -1)

    def judged(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each chunk's hidden activations and logit from its max-pooled features."""
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias


def chunk_starts(n_bytes: int) -> np.ndarray:
    """Return the chunk start offsets. The last chunk ends at the end of the text, and an empty text has one chunk."""
    last_start = max(0, n_bytes - CHUNK_BYTES)
    return np.append(np.arange(0, last_start, _STRIDE), last_start)


def fit(
    texts: Sequence[bytes], labels: Sequence[int], steps: int, seed: int
) -> Network:
    """Train with Adam on randomly sampled chunks of the texts.

    If only one class is present, the network always predicts that class. With no examples, it predicts class 1.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(rng)
    by_class = [
        [_sliding_chunks(text) for text, label in zip(texts, labels) if label == target]
        for target in (0, 1)
    ]
    if not all(by_class):
        constant_logit = np.float32([-np.inf if by_class[0] else np.inf])
        return network._replace(
            output=np.zeros_like(network.output), output_bias=constant_logit
        )

    targets = np.repeat(np.float32([0, 1]), _TEXTS_PER_CLASS)
    adam_state = [np.zeros((2, *weights.shape), np.float32) for weights in network]
    for step in range(1, steps + 1):
        batch = (
            examples[i]
            for examples in by_class
            for i in rng.integers(len(examples), size=_TEXTS_PER_CLASS)
        )
        chunks = np.concatenate(
            [text[rng.integers(len(text), size=_CHUNKS_PER_TEXT)] for text in batch]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, gradient, moments in zip(
            network, compute_gradients(network, chunks, targets), adam_state
        ):
            weights -= learning_rate * (
                _adam_direction(gradient, moments, step) + _WEIGHT_DECAY * weights
            )

    # Training batches are class-balanced; adjust the bias to restore the true class prior.
    return network._replace(
        output_bias=network.output_bias
        + np.float32(np.log(len(by_class[1]) / len(by_class[0])))
    )


def compute_gradients(
    network: Network, chunks: np.ndarray, targets: np.ndarray
) -> Network:
    """Compute the gradients of the mean log loss. Each target must have the same number of consecutive chunks."""
    windows, feature_maps = network.convolved(chunks)
    pooled = feature_maps.max(axis=0)
    activations, logits = network.judged(pooled)
    errors = _sigmoid(logits.reshape(len(targets), -1).mean(axis=1)) - targets

    grad_logits = np.repeat(errors, len(chunks) // len(targets)) / len(chunks)
    grad_hidden = np.outer(grad_logits, network.output) * (activations > 0)
    grad_pooled = grad_hidden @ network.hidden.T

    # Max pooling propagates gradients only to each filter's argmax position.
    max_windows = windows[feature_maps.argmax(axis=0), np.arange(len(chunks))[:, None]]
    embedded = network.embedding[max_windows].reshape(*grad_pooled.shape, -1)
    grad_embed = np.zeros_like(network.embedding)
    np.add.at(
        grad_embed,
        max_windows,
        (grad_pooled[:, :, None] * network.filters.T).reshape(*max_windows.shape, -1),
    )
    return Network(
        embedding=grad_embed,
        filters=np.einsum("cfi,cf->if", embedded, grad_pooled),
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=activations.T @ grad_logits,
        output_bias=grad_logits.sum(keepdims=True),
    )


def _sliding_chunks(text: bytes) -> np.ndarray:
    """Return a sliding window view with one chunk per start offset."""
    tokens = np.frombuffer(text, np.uint8)
    if len(tokens) < CHUNK_BYTES:
        tokens = np.append(
            tokens, np.full(CHUNK_BYTES - len(tokens), _PADDING, np.uint16)
        )
    return sliding_window_view(tokens, CHUNK_BYTES)


def _mark_repeats(chunks: np.ndarray) -> np.ndarray:
    flat_bytes = np.append(
        chunks.astype(np.uint8), np.zeros(_REPEAT_BYTES - 1, np.uint8)
    )
    hashes = hash_byte_ngrams(flat_bytes, _REPEAT_BYTES).reshape(chunks.shape)[
        :, : 1 - _REPEAT_BYTES
    ]
    # Pack each n-gram's offset into the low byte of its hash, so a repeat sorts right after its previous occurrence.
    sorted_keys = np.sort(
        combine_hashes(hashes, hashes) << 8
        | np.arange(hashes.shape[1], dtype=np.uint64)
    )
    chunk_idx, key_idx = np.nonzero(sorted_keys[:, 1:] ^ sorted_keys[:, :-1] < 256)
    marked = chunks.astype(np.uint16)
    marked[chunk_idx, sorted_keys[chunk_idx, key_idx + 1] & 255] = _REPEAT
    return np.where(chunks == _PADDING, chunks, marked)


def _init_network(rng: np.random.Generator) -> Network:
    def init_weights(fan_in: int, *shape: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

    filter_fan_in = _FILTER_WIDTH * _EMBEDDING_SIZE
    return Network(
        embedding=init_weights(_EMBEDDING_SIZE, _REPEAT + 1, _EMBEDDING_SIZE),
        filters=init_weights(filter_fan_in, filter_fan_in, _FILTERS),
        hidden=init_weights(_FILTERS, _FILTERS, _HIDDEN_UNITS),
        hidden_bias=np.zeros(_HIDDEN_UNITS, np.float32),
        output=init_weights(_HIDDEN_UNITS, _HIDDEN_UNITS),
        output_bias=np.zeros(1, np.float32),
    )


def _adam_direction(gradient: np.ndarray, moments: np.ndarray, step: int) -> np.ndarray:
    """Update Adam's first and second moment estimates in place and return the bias-corrected update direction."""
    for moment, value, beta in zip(moments, (gradient, gradient**2), _ADAM_BETAS):
        moment += (1 - beta) * (value - moment)
    m_hat, v_hat = (
        moment / (1 - beta**step) for moment, beta in zip(moments, _ADAM_BETAS)
    )
    return m_hat / (np.sqrt(v_hat) + 1e-8)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
