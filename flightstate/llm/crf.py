"""A linear-chain conditional random field (CRF) for BIO span tagging.

Tokens are passed as a matrix of feature ids, with one row per feature template and one column per token. `offsets`
holds the sequence boundaries. Each sequence is implicitly preceded and followed by an OUTSIDE token.
"""

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
FORBIDDEN_SCORE = -1e4
EPOCHS = 6
BATCH_SIZE = 64
LEARNING_RATE = 0.3
REG_PARAM = 2e-3


@dataclass(frozen=True)
class Crf:
    """CRF parameters: weights per (feature, tag) and transition scores per (previous tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score for each token and tag."""
        return sum(self.weights.take(template, axis=0) for template in features)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the most likely tags for all sequences.

        A token is OUTSIDE on the best path if its OUTSIDE margin exceeds any possible gain from transitions and
        its successor. This holds for nearly all tokens, so Viterbi only runs on the short segments between them.
        """
        scores = self.emissions(features)
        allowed_transitions = self.transitions[self.transitions > FORBIDDEN_SCORE]
        # Retagging a token as OUTSIDE forces an INSIDE successor to become BEGIN.
        successor_loss = np.append(
            np.maximum(scores[1:, INSIDE] - scores[1:, BEGIN], 0), 0
        )[: len(scores)]
        margin = scores[:, OUTSIDE] - np.maximum(scores[:, BEGIN], scores[:, INSIDE])
        ambiguous_idx = np.flatnonzero(
            margin <= 3 * np.ptp(allowed_transitions) + successor_loss
        )
        starts = np.flatnonzero(
            (np.diff(ambiguous_idx, prepend=-2) > 1) | np.isin(ambiguous_idx, offsets)
        )
        tags = np.full(len(scores), OUTSIDE)
        tags[ambiguous_idx] = viterbi(
            scores[ambiguous_idx],
            self.transitions,
            np.append(starts, len(ambiguous_idx)),
        )
        return tags


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Find the highest-scoring tags, vectorized across sequences. Sequences must be non-empty."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[:-1][order]
    lengths = lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)))
    steps = list(enumerate(active_counts, start=1))
    best_scores = scores[starts] + transitions[OUTSIDE]
    backpointers = np.zeros(scores.shape, np.int8)
    for step, num_active in steps:
        pos = starts[:num_active] + step
        path_scores = best_scores[:num_active, :, None] + transitions
        backpointers[pos], best_scores[:num_active] = (
            path_scores.argmax(axis=1),
            path_scores.max(axis=1) + scores[pos],
        )
    tags = np.empty(len(scores), np.int64)
    tags[starts + lengths - 1] = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step, num_active in reversed(steps):
        pos = starts[:num_active] + step
        tags[pos - 1] = backpointers[pos, tags[pos]]
    return tags


def train(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    feature_count: int,
    seed: int = 0,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood with AdaGrad, batching sequences by length."""
    model = Crf(
        np.zeros((feature_count, len(TAGS)), np.float32),
        np.zeros((len(TAGS), len(TAGS))),
    )
    model.transitions[OUTSIDE, INSIDE] = FORBIDDEN_SCORE
    accumulators = np.full(model.weights.shape, 1e-2), np.full(
        model.transitions.shape, 1e-2
    )
    lengths = np.diff(offsets)
    by_length = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
    batches = [
        by_length[start : start + BATCH_SIZE]
        for start in range(0, len(by_length), BATCH_SIZE)
    ]
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for batch_idx in rng.permutation(len(batches)):
            gradients = _compute_gradients(
                model,
                features,
                tags,
                offsets[batches[batch_idx]],
                lengths[batches[batch_idx]],
            )
            for parameter, gradient, accumulator in zip(
                (model.weights, model.transitions), gradients, accumulators
            ):
                gradient = np.where(
                    parameter > FORBIDDEN_SCORE, gradient + REG_PARAM * parameter, 0
                )
                accumulator += gradient**2
                parameter -= LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _compute_gradients(
    model: Crf,
    features: np.ndarray,
    tags: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed counts with forward-backward. Sequences are padded with OUTSIDE tokens."""
    steps = np.arange(-1, lengths.max() + 1)[:, None]
    token_mask = (steps >= 0) & (steps < lengths)
    token_idx = (starts + steps)[token_mask]
    features = features[:, token_idx]
    observed = np.zeros((*token_mask.shape, len(TAGS)))
    observed[..., OUTSIDE] = 1
    potentials = observed.copy()
    observed[token_mask] = np.eye(len(TAGS))[tags[token_idx]]
    potentials[token_mask] = np.exp(model.emissions(features), dtype=np.float64)

    transition_potentials = np.exp(model.transitions)
    forward = potentials.copy()
    backward = potentials.copy()
    for step in range(1, len(steps)):
        forward[step] *= forward[step - 1] @ transition_potentials
        forward[step] /= forward[step].sum(axis=1, keepdims=True)
        backward[-step - 1] *= backward[-step] @ transition_potentials.T
        backward[-step - 1] /= backward[-step - 1].sum(axis=1, keepdims=True)
    pair_marginals = (
        forward[:-1, :, :, None] * transition_potentials * backward[1:, :, None, :]
    )
    pair_marginals /= pair_marginals.sum(axis=(2, 3), keepdims=True)

    errors = (pair_marginals.sum(axis=2) - observed[1:])[token_mask[1:]]
    tag_grads = [
        np.bincount(features.ravel(), np.tile(error, len(features)), len(model.weights))
        for error in errors.T
    ]
    return np.column_stack(tag_grads), pair_marginals.sum(axis=(0, 1)) - np.einsum(
        "sbi,sbj->ij", observed[:-1], observed[1:]
    )
