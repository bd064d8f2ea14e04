"""A hidden Markov model over a fixed symbol set, with the forward and backward passes that run on each partition."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tidemill.llm.batches import segment_ids, concat_ranges

# Training splits sequences into segments of this length and processes this many per vectorized batch.
SEGMENT_LENGTH, _SEGMENTS_AT_ONCE = 128, 1024

# Pseudocounts added to each state in proportion to overall symbol frequency, so no symbol has zero probability.
_PRIOR_TOKENS = 1000.0


@dataclass(frozen=True)
class HiddenMarkovModel:
    """``start[i]``, ``transitions[i, j]`` and ``emissions[symbol, i]`` are probabilities for states ``i`` and ``j``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(cls, symbol_probs: np.ndarray, states: int) -> HiddenMarkovModel:
        """Initialize with high self-transition probabilities and emissions randomly perturbed from ``symbol_probs``."""
        noise = np.random.default_rng(0).lognormal(
            sigma=0.5, size=(len(symbol_probs), states)
        )
        transitions = 0.95 * np.eye(states) + 0.05 / states
        return cls(
            np.full(states, 1 / states),
            transitions,
            _normalise(symbol_probs[:, None] * noise, axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, symbol_probs: np.ndarray
    ) -> HiddenMarkovModel:
        """Estimate the model from summed ``expected_counts`` (the Baum-Welch M-step)."""
        start, transitions, emissions = np.split(counts, [1, 1 + counts.shape[1]])
        return cls(
            _normalise(start[0] + 1, axis=0),
            _normalise(transitions + 1 / len(transitions), axis=1),
            _normalise(emissions + _PRIOR_TOKENS * symbol_probs[:, None], axis=0),
        )

    def no_counts(self) -> np.ndarray:
        """Return a zero count matrix with a column per state, stacking the start, transition and emission rows."""
        return np.zeros((1 + len(self.start) + len(self.emissions), len(self.start)))

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run the Baum-Welch E-step over all symbols of the concatenated sequences delimited by ``bounds``."""
        segment_counts = -(-np.diff(bounds) // SEGMENT_LENGTH)
        sequence_ids = segment_ids(segment_counts)
        starts = bounds[sequence_ids] + SEGMENT_LENGTH * concat_ranges(
            0, segment_counts
        )
        lengths = np.minimum(bounds[sequence_ids + 1] - starts, SEGMENT_LENGTH)
        counts = self.no_counts()
        for offset in range(0, len(starts), _SEGMENTS_AT_ONCE):
            batch_indices = offset + np.argsort(
                -lengths[offset : offset + _SEGMENTS_AT_ONCE], kind="stable"
            )
            counts += self._forward_backward(
                symbols, starts[batch_indices], lengths[batch_indices]
            )
        return counts

    def log_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each full sequence, using the scaled forward algorithm."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        log_probs = np.zeros(len(lengths))
        for observed, _, _, scale in self._forward(
            symbols, bounds[order], lengths[order], np.float64
        ):
            log_probs[: len(observed)] += np.log10(scale)
        return log_probs[np.argsort(order)]

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, dtype: type
    ) -> Iterator[tuple]:
        """Run a vectorized forward pass over sequences, which must be sorted by descending length.

        Each step yields, for every active sequence, the observed symbol, the predicted state probabilities before
        observing it, the factor that updates those probabilities, and the symbol's conditional probability.
        """
        transitions = self.transitions.astype(dtype)
        emissions = self.emissions.astype(dtype)
        predicted = np.tile(self.start.astype(dtype), (len(starts), 1))
        ones = np.ones(len(self.start), dtype)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()
        ):
            observed = symbols[starts[:n_active] + step]
            predicted = predicted[:n_active]
            factor = emissions.take(observed, axis=0)
            scale = (predicted * factor) @ ones
            factor *= (1 / scale)[:, None]
            yield observed, predicted, factor, scale
            predicted = (predicted * factor) @ transitions

    def _forward_backward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        states = len(self.start)
        transitions_t = self.transitions.T.astype(np.float32)
        transition_weights = np.zeros((states, states))
        backward_message = np.zeros((0, states), np.float32)
        observations, posteriors = [], []
        for observed, predicted, factor, _ in reversed(
            list(self._forward(symbols, starts, lengths, np.float32))
        ):
            n_continuing = len(backward_message)
            transition_weights += (
                predicted[:n_continuing] * factor[:n_continuing]
            ).T @ backward_message
            factor[:n_continuing] *= backward_message @ transitions_t
            backward_message = factor
            observations.append(observed)
            posteriors.append((predicted * backward_message).T)
        observed, state_posteriors = np.concatenate(
            observations, dtype=np.intp
        ), np.empty((states, lengths.sum()))
        np.concatenate(posteriors, axis=1, out=state_posteriors)
        emission_counts = np.column_stack(
            [
                np.bincount(observed, weights, len(self.emissions))
                for weights in state_posteriors
            ]
        )
        return np.vstack(
            [
                posteriors[-1].sum(axis=1),
                transition_weights * self.transitions,
                emission_counts,
            ]
        )


def _normalise(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
