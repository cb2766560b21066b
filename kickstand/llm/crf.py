"""A linear-chain conditional random field (CRF) for word-level language identification."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kickstand.llm import texts as T

FEATURE_HASH_BITS = 17
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_LEARNING_RATE = 0.1


class LinearChainCRF:
    """A CRF with weights for hashed word features and for transitions between adjacent labels."""

    def __init__(self, lexicons: Sequence[Sequence[str]]):
        """Initialize all weights to zero. `lexicons` holds the frequent words of each label."""
        self.lexicons = [pa.array(words, pa.string()) for words in lexicons]
        self.weights = np.zeros((len(lexicons), 1 << FEATURE_HASH_BITS), np.float32)
        self.transitions = np.zeros((len(lexicons), len(lexicons)))

    def marginals(self, words: T.EncodedWords) -> np.ndarray:
        """Return marginal probabilities of shape (labels, words), given each word's full text."""
        potentials = self._potentials(words, self._features(words.vocabulary))
        alpha, beta = forward_backward(
            potentials, np.exp(self.transitions), words.bounds
        )
        return _normalize(alpha * potentials * beta)

    def fit(self, batches: Sequence[tuple[T.EncodedWords, np.ndarray]]) -> None:
        """Maximize the log-likelihood of the word labels, taking one AdaGrad step per batch."""
        parameters = self.weights, self.transitions
        accumulators = [np.ones_like(param) for param in parameters]
        for words, labels in batches:
            for param, sum_sq, grad in zip(
                parameters, accumulators, self.gradient(words, labels)
            ):
                sum_sq += grad**2
                param += _LEARNING_RATE * grad / np.sqrt(sum_sq)

    def gradient(
        self, words: T.EncodedWords, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and transition gradients, as observed minus expected counts."""
        features = self._features(words.vocabulary)
        potentials = self._potentials(words, features)
        transition_potentials = np.exp(self.transitions)
        alpha, beta = forward_backward(potentials, transition_potentials, words.bounds)
        one_hot = np.eye(len(transition_potentials))[:, labels]

        feature_ids, word_ids = (np.concatenate(part) for part in zip(*features))
        feature_grads = [
            np.bincount(
                feature_ids,
                np.bincount(words.codes, residual)[word_ids],
                1 << FEATURE_HASH_BITS,
            )
            for residual in one_hot - _normalize(alpha * potentials * beta)
        ]
        next_idx = np.flatnonzero(~T.is_run_start(T.parent_indices(words.bounds)))
        outgoing = (alpha * potentials)[:, next_idx - 1]
        incoming = (potentials * beta)[:, next_idx]
        expected = transition_potentials * (
            outgoing
            / (outgoing * (transition_potentials @ incoming)).sum(axis=0)
            @ incoming.T
        )
        return (
            np.array(feature_grads),
            one_hot[:, next_idx - 1] @ one_hot[:, next_idx].T - expected,
        )

    def _features(self, vocabulary: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Extract feature groups, each as parallel arrays of weight and vocabulary indices."""
        delimited_words = pc.binary_join_element_wise("<", vocabulary, ">", "")
        bounds = T.sizes_to_bounds(pc.utf8_length(delimited_words))
        joined = (
            "".join(delimited_words.to_numpy(zero_copy_only=False))
            + " " * _LONGEST_AFFIX
        )
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
        word_ids = T.parent_indices(bounds)
        remaining_chars = bounds[1:][word_ids] - np.arange(len(word_ids))

        features = []
        chars = T.combine_hashes(chars, chars)
        for width in range(1, _LONGEST_AFFIX + 2):
            feature_ids = (
                T.window_hashes(chars, width) >> np.uint64(64 - FEATURE_HASH_BITS)
            ).view(np.int64)
            if width <= _LONGEST_GRAM:
                # Use n-grams at every position; those with a boundary marker cover short affixes.
                starts = np.flatnonzero(remaining_chars >= width)
            else:
                is_long_enough = np.diff(bounds) >= width
                starts = np.concatenate(
                    [bounds[:-1][is_long_enough], bounds[1:][is_long_enough] - width]
                )
            features.append((feature_ids[starts], word_ids[starts]))
        for feature_id, lexicon in enumerate(self.lexicons):
            lexicon_word_ids = np.flatnonzero(pc.is_in(vocabulary, lexicon))
            features.append(
                (np.full(len(lexicon_word_ids), feature_id), lexicon_word_ids)
            )
        return features

    def _potentials(self, words: T.EncodedWords, features: list) -> np.ndarray:
        scores = np.zeros((len(self.weights), len(words.vocabulary)))
        for feature_ids, word_ids in features:
            for label_scores, weights in zip(scores, self.weights):
                label_scores += np.bincount(
                    word_ids, weights[feature_ids], len(label_scores)
                )
        return np.exp(scores - scores.max(axis=0)).take(words.codes, axis=1)


def forward_backward(
    potentials: np.ndarray, transition_potentials: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the incoming forward and backward messages at each word."""
    text_ids = T.parent_indices(bounds)
    alpha = _pass_messages(
        potentials, transition_potentials.T, T.is_run_start(text_ids)
    )
    beta = _pass_messages(
        potentials[:, ::-1], transition_potentials, T.is_run_start(text_ids[::-1])
    )
    return alpha, beta[:, ::-1]


def _pass_messages(
    potentials: np.ndarray, transition_matrix: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Propagate messages along the chain, resetting at the start of each text.

    The chain is split into blocks that are processed in lockstep, so long and short texts vectorize
    equally well. Each block passes its last message to the next, and the sweep repeats until these
    boundary messages converge. The effect of the initial message decays quickly, so two sweeps are
    usually enough.
    """
    num_labels, length = potentials.shape
    block_size = math.isqrt(length) + 1
    num_blocks = length // block_size + 1
    padding = num_blocks * block_size - length
    padded = np.pad(potentials, [(0, 0), (0, padding)], constant_values=1)
    blocks = np.ascontiguousarray(
        padded.reshape(num_labels, num_blocks, block_size).transpose(2, 0, 1)
    )
    reset_mask = (
        np.pad(is_text_start, (0, padding), constant_values=True)
        .reshape(num_blocks, block_size)
        .T
    )

    messages = np.empty_like(blocks)
    boundary_messages = np.full((num_labels, num_blocks), 1 / num_labels)
    while True:
        message = boundary_messages
        for i in range(block_size):
            messages[i] = np.where(reset_mask[i], 1 / num_labels, message)
            message = _normalize(transition_matrix @ (messages[i] * blocks[i]))
        previous_messages = boundary_messages
        boundary_messages = np.roll(message, 1, axis=1)
        if np.allclose(boundary_messages, previous_messages, rtol=1e-12, atol=0):
            return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :length]


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
