"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Each state is a history seen in training, with an arc for each token observed after it. Its failure arc backs off to
the history without its oldest token (Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing
Statistical Language Models", 2003). Each history is smoothed with a Dirichlet prior based on the lower-order
distribution (MacKay and Peto, 1995), so that every state's outgoing probabilities sum to one:

    P(w | h) = (count(h w) + prior * P(w | shorter h)) / (count(h) + prior)
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

ROOT = 0

_LANE_TOKENS = 256


class NGrams(NamedTuple):
    """Distinct n-grams of one order. Prefixes and suffixes are indices into the (n-1)-grams."""

    prefix: np.ndarray  # index of the n-gram without its last token; 0 for unigrams
    suffix: np.ndarray  # index of the n-gram without its first token; 0 for unigrams
    token: np.ndarray  # last token of the n-gram
    count: np.ndarray  # number of occurrences in the training data


@dataclass(frozen=True)
class BackoffAutomaton:
    """An array-backed automaton. Weights are log10 probabilities, and arcs are keyed by source state and token."""

    arc_keys: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray  # the root entry is the out-of-vocabulary weight
    order: int

    @classmethod
    def build(
        cls, ngrams_by_order: Sequence[NGrams], unigram_mass: float, prior: float
    ) -> BackoffAutomaton:
        """Build from n-grams of order 1, 2 and so on. Unigram probability is (count + 0.5) / ``unigram_mass``."""
        arcs = []
        failure_arcs = [(np.array([ROOT], np.int32), np.log10([0.5 / unigram_mass]))]
        lower_order_offset, state_offset = ROOT, ROOT + 1
        probability = (ngrams_by_order[0].count + 0.5) / unigram_mass
        for order, ngrams in enumerate(ngrams_by_order, 1):
            if order > 1:
                history_count = ngrams_by_order[order - 2].count[ngrams.prefix]
                probability = (ngrams.count + prior * probability[ngrams.suffix]) / (
                    history_count + prior
                )
            observed = np.flatnonzero(ngrams.count).astype(np.int32)
            if order < len(ngrams_by_order):
                targets = state_offset + observed
                failure_arcs.append(
                    (
                        lower_order_offset + ngrams.suffix,
                        np.log10(prior / (ngrams.count + prior)),
                    )
                )
            else:
                targets = lower_order_offset + ngrams.suffix[observed]
            keys = _arc_keys(
                lower_order_offset + ngrams.prefix[observed], ngrams.token[observed]
            )
            arcs.append((keys, targets, np.log10(probability[observed])))
            lower_order_offset = state_offset
            state_offset = state_offset + len(ngrams.count)
        keys, *targets_and_weights = map(
            np.concatenate, [*zip(*arcs), *zip(*failure_arcs)]
        )
        return cls(pd.Index(keys), *targets_and_weights, len(ngrams_by_order))

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one token, backing off as needed. Return the new states and the weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_indices = self.arc_keys.get_indexer(
                _arc_keys(states[pending], tokens[pending])
            )
            has_arc = arc_indices >= 0
            matched = pending[has_arc]
            unmatched = pending[~has_arc]
            weights[matched] += self.arc_weights[arc_indices[has_arc]]
            states[matched] = self.arc_targets[arc_indices[has_arc]]
            weights[unmatched] += self.failure_weights[states[unmatched]]
            pending = unmatched[states[unmatched] != ROOT]
            states[unmatched] = self.failure_targets[states[unmatched]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The sequence is split into vectorised lanes. A state depends only on the last order - 1 tokens,
        so warming up each lane on that many preceding tokens gives the same result as a sequential pass.
        """
        warmup_len = self.order - 1
        n_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.pad(
            tokens, (warmup_len, _LANE_TOKENS), constant_values=np.iinfo(np.int32).max
        )
        states = np.full(n_lanes, ROOT)
        weights = np.empty((n_lanes, warmup_len + _LANE_TOKENS))
        for offset in range(warmup_len + _LANE_TOKENS):
            states, weights[:, offset] = self.step(
                states, padded[offset::_LANE_TOKENS][:n_lanes]
            )
        return weights[:, warmup_len:].reshape(-1)[: len(tokens)]


def _arc_keys(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    # Multiplying by an odd constant keeps the keys unique and spreads them across hash buckets.
    return (states.astype(np.int64) << 32 | tokens) * 0x2545F4914F6CDD1D
