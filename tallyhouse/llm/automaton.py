"""A smoothed n-gram model as a weighted automaton with failure arcs, for one block of documents.

Each n-gram seen in training is an arc from the state of its history. If a state has no arc for the
next word, its failure arc backs off to the next shorter history, weighted by the probability mass
reserved by smoothing (Allauzen, Mohri and Roark, 2003).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from tallyhouse.llm.arrays import mix64

# Word ids are block-local and start at 0. Id 0 ends a text and is the next text's initial history.
END_TOKEN = 0

_ROOT = 0
_LANE_TOKENS = 128


class NGrams(NamedTuple):
    """A block's distinct n-grams of one order, sorted by history and last word."""

    # Hash that identifies each n-gram consistently across blocks.
    fingerprint: np.ndarray
    # Indices into the (n-1)-grams: history drops the last word, and suffix drops the first.
    history: np.ndarray
    suffix: np.ndarray
    word: np.ndarray
    # Index of the n-gram ending at each token, or -1 if it would cross a document boundary.
    ending_at: np.ndarray


def extract_ngrams(
    vocabulary: np.ndarray, tokens: np.ndarray, order: int
) -> list[NGrams]:
    """Extract n-grams of 1 to ``order`` words. ``tokens`` must start with ``END_TOKEN``."""
    empty_context = np.zeros(len(vocabulary), np.int64)
    levels = [
        NGrams(
            vocabulary, empty_context, empty_context, np.arange(len(vocabulary)), tokens
        )
    ]
    for length in range(2, order + 1):
        lower_order = levels[-1]
        can_extend = (lower_order.ending_at[:-1] >= 0) & (
            (tokens[:-1] != END_TOKEN) | (length == 2)
        )
        positions = np.flatnonzero(can_extend) + 1
        ending_at = np.full(len(tokens), -1)
        keys = (
            lower_order.ending_at[positions - 1] * len(vocabulary) + tokens[positions]
        )
        unique_keys, ending_at[positions] = np.unique(keys, return_inverse=True)
        history, word = np.divmod(unique_keys, len(vocabulary))
        suffix = np.empty(len(unique_keys), np.int64)
        suffix[ending_at[positions]] = lower_order.ending_at[positions]
        fingerprint = mix64(mix64(~lower_order.fingerprint[history]) + vocabulary[word])
        levels.append(NGrams(fingerprint, history, suffix, word, ending_at))
    return levels


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting counts into a normalised distribution per history.

    Unigrams add the pseudocount ``additive``, and all out-of-vocabulary words share one zero-count
    entry. A history seen ``c`` times is interpolated with the lower-order distribution, weighted as
    ``strength * c ** growth`` observations. This is Witten-Bell smoothing with the number of
    distinct continuations estimated by Heaps' law, which avoids aggregating them per history.
    """

    additive: float = 0.5
    strength: float = 4.0
    growth: float = 0.8

    def word_probabilities(
        self, counts: np.ndarray, n_tokens: int, vocab_size: int
    ) -> np.ndarray:
        """Return smoothed unigram probabilities, given the token count and vocabulary size."""
        return (counts + self.additive) / (n_tokens + self.additive * (vocab_size + 1))

    def set_aside(self, counts: np.ndarray) -> np.ndarray:
        """Return the backoff probability mass for histories with the given counts."""
        prior = self.strength * np.maximum(counts, 1) ** self.growth
        return prior / (counts + prior)


@dataclass(frozen=True)
class NGramAutomaton:
    """An automaton with arcs sorted by ``state * n_words + word`` and one failure arc per state.

    Weights are log10 probabilities. The root has an arc for every word, so backoff stops there.
    """

    order: int
    n_words: int
    arc_key: np.ndarray
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray

    @classmethod
    def build(
        cls,
        levels: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        unigram_probabilities: np.ndarray,
        smoothing: Smoothing,
    ) -> Self:
        """Build the automaton for the n-grams in ``levels`` from global training ``counts``."""
        n_words = len(unigram_probabilities)
        arcs, failure_arcs = [], [([_ROOT], [0.0])]
        # The target state, count and probability of each (n-1)-gram.
        states = np.array([_ROOT])
        history_counts = None
        probability = unigram_probabilities
        n_states = 1
        for length, (ngrams, count) in enumerate(zip(levels, counts), start=1):
            is_arc = (count > 0) | (length == 1)
            is_state = (
                (count > 0)
                & (length < len(levels))
                & ((ngrams.word != END_TOKEN) | (length == 1))
            )
            if length > 1:
                backoff = smoothing.set_aside(history_counts)[ngrams.history]
                observed = count / np.maximum(history_counts, 1)[ngrams.history]
                probability = (1 - backoff) * observed + backoff * probability[
                    ngrams.suffix
                ]
            target = states[ngrams.suffix]
            failure_arcs.append(
                (target[is_state], np.log10(smoothing.set_aside(count[is_state])))
            )
            target[is_state] = n_states + np.arange(is_state.sum())
            n_states += is_state.sum()
            key = states[ngrams.history] * n_words + ngrams.word
            arcs.append((key[is_arc], target[is_arc], np.log10(probability[is_arc])))
            states, history_counts = target, count
        columns = [
            np.concatenate(column) for column in (*zip(*arcs), *zip(*failure_arcs))
        ]
        return cls(len(levels), n_words, *columns)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability given its history. Texts end with ``END_TOKEN``.

        Tokens are split into lanes that are processed in lockstep. A state depends only on the last
        ``order - 1`` tokens, so each lane starts that many tokens early to initialise its state.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _LANE_TOKENS), constant_values=END_TOKEN
        )
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        weights = np.empty((overlap + _LANE_TOKENS, len(lane_starts)))
        for step in range(len(weights)):
            states, weights[step] = self._advance(states, padded[lane_starts + step])
        return weights[overlap:].T.ravel()[: len(tokens)]

    def _advance(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Transition each state on its word, following failure arcs until an arc matches."""
        next_states = np.empty_like(states)
        weights = np.zeros(len(states))
        lanes = np.arange(len(states))
        while len(lanes):
            keys = states * self.n_words + words
            arcs = np.searchsorted(self.arc_key, keys, side="right") - 1
            no_arc = self.arc_key[arcs] != keys
            weights[lanes] += np.where(
                no_arc, self.failure_weight[states], self.arc_weight[arcs]
            )
            next_states[lanes] = self.arc_target[arcs]
            lanes = lanes[no_arc]
            states = self.failure_target[states[no_arc]]
            words = words[no_arc]
        return next_states, weights
