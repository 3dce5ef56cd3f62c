"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

The score of a tag sequence is the sum of its tagged tokens' emissions, plus a transition weight for
each adjacent tagged pair. With binary tags, each forward or backward message is a scalar: the odds
that the token is tagged.

A sequence may also be weakly labelled, indicating only that at least one candidate token is tagged.
The all-untagged assignment has weight 1, so the probability of a weak label depends only on the
partition function, and the token tags remain latent.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from sojourn.llm.optimise import minimise

_TOLERANCE = 1e-12
_MAX_LOG_ODDS = 100.0

# Probability that a sequence with no tagged tokens is mislabelled as positive.
LABEL_NOISE = 0.02


def _forward(odds: np.ndarray, edge_potentials: np.ndarray) -> np.ndarray:
    """Compute forward messages: each token's tag odds given the tokens up to and including it.

    Messages are updated in parallel until they converge. The result matches the sequential
    recursion, but takes only a few vectorised iterations regardless of sequence length.
    """
    messages = odds.copy()
    stale_idx = np.flatnonzero(edge_potentials != 1)
    while len(stale_idx):
        incoming = messages[stale_idx - 1]
        updated = (
            odds[stale_idx]
            * (1 + edge_potentials[stale_idx] * incoming)
            / (1 + incoming)
        )
        changed_idx = stale_idx[
            np.abs(updated - messages[stale_idx]) > _TOLERANCE * updated
        ]
        messages[stale_idx] = updated
        stale_idx = changed_idx[changed_idx + 1 < len(odds)] + 1
    return messages


def _posteriors(
    emissions: np.ndarray, transition: float, seq_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token marginals, adjacent-pair marginals and per-token log partition terms."""
    odds = np.exp(emissions.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    same_sequence = seq_ids[1:] == seq_ids[:-1]
    edge_potentials = np.where(same_sequence, np.exp(transition), 1.0)
    forward = _forward(odds, np.append(1.0, edge_potentials))
    backward = _forward(odds[::-1], np.append(1.0, edge_potentials[::-1]))[::-1]
    posterior_odds = forward * backward / odds
    pair_weights = edge_potentials * forward[:-1] * backward[1:]
    pair_marginals = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return (
        posterior_odds / (1 + posterior_odds),
        pair_marginals * same_sequence,
        np.log1p(forward),
    )


def forward_backward(
    emissions: np.ndarray, transition: float, seq_ids: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return token marginals, the expected count of adjacent tagged pairs, and the log partition.

    Args:
        emissions: Each token's score for being tagged.
        transition: The score for two adjacent tagged tokens.
        seq_ids: The sequence id of each token.
    """
    marginals, pair_marginals, log_z_terms = _posteriors(emissions, transition, seq_ids)
    return marginals, pair_marginals.sum(), log_z_terms.sum()


def nll_and_gradients(
    emissions: np.ndarray,
    transition: float,
    seq_ids: np.ndarray,
    tags: np.ndarray,
    is_latent: np.ndarray,
) -> tuple[float, np.ndarray, float]:
    """Return the negative log-likelihood and its emission and transition gradients.

    ``seq_ids`` are zero-based. For sequences where ``is_latent`` is true, ``tags`` only marks
    candidates: the label asserts that at least one of them is tagged and that no other token is.
    """
    emissions = np.where(is_latent[seq_ids] & ~tags, -_MAX_LOG_ODDS, emissions)
    tags = tags & ~is_latent[seq_ids]
    marginals, pair_marginals, log_z_terms = _posteriors(emissions, transition, seq_ids)
    log_partitions = np.bincount(seq_ids, log_z_terms, len(is_latent))
    p_negative_label = (1 - LABEL_NOISE) * np.exp(-log_partitions)
    losses = np.where(is_latent, -np.log1p(-p_negative_label), log_partitions)
    log_z_grads = np.where(is_latent, p_negative_label / (p_negative_label - 1), 1.0)[
        seq_ids
    ]
    n_pairs = np.count_nonzero(tags[1:] & tags[:-1] & (seq_ids[1:] == seq_ids[:-1]))
    loss = losses.sum() - emissions[tags].sum() - transition * n_pairs
    return (
        loss,
        log_z_grads * marginals - tags,
        (log_z_grads[1:] * pair_marginals).sum() - n_pairs,
    )


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF. The last entry in ``weights`` is zero and is used for unseen features."""

    features: pd.Index
    weights: np.ndarray
    bias: float
    transition: float

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute emission scores from a matrix with one row of feature hashes per token."""
        feature_idx = self.features.get_indexer(features.ravel()).reshape(
            features.shape
        )
        return self.bias + self.weights[feature_idx].sum(axis=1)


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    seq_ids: np.ndarray,
    is_latent: np.ndarray,
    ridge: float,
) -> Tagger:
    """Fit a CRF by minimising the negative log-likelihood plus ``ridge * ||weights||^2 / 2``.

    If there are no tagged or candidate tokens, return a model that tags nothing.
    """
    if not tags.any():
        return Tagger(pd.Index([], np.int64), np.zeros(1), -_MAX_LOG_ODDS, 0.0)
    feature_idx, unique_features = pd.factorize(features.ravel())

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, transition = params[-2:]
        emissions = bias + params[feature_idx].reshape(features.shape).sum(axis=1)
        loss, emission_grads, transition_grad = nll_and_gradients(
            emissions, transition, seq_ids, tags, is_latent
        )
        feature_grads = np.bincount(
            feature_idx, np.repeat(emission_grads, features.shape[1])
        )
        gradient = np.append(feature_grads, [emission_grads.sum(), transition_grad])
        return loss + ridge * (params @ params) / 2, gradient + ridge * params

    best_params = minimise(objective, np.zeros(len(unique_features) + 2))
    return Tagger(
        pd.Index(unique_features), np.append(best_params[:-2], 0.0), *best_params[-2:]
    )
