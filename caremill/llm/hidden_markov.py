"""A hidden Markov model over integer symbols, vectorised across sequences.

Sequences are concatenated in one array and processed in descending length order, so the sequences
still active at each time step are a prefix of those active at the previous step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from caremill.llm.arrays import sizes_to_offsets

# Pseudocounts per state, distributed by overall symbol frequency so that no symbol has zero probability.
_EMISSION_PRIOR = 1000.0
_TRANSITION_PRIOR = 0.1
# States initially persist for about 20 symbols, which lets them specialise in languages and topics.
_INITIAL_STAY = 0.95


@dataclass(frozen=True)
class HiddenMarkovChain:
    """An HMM parameterised by ``start[state]``, ``transitions[state, next state]`` and ``emissions[symbol, state]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, num_states: int, seed: int = 0
    ) -> HiddenMarkovChain:
        """Initialise a model whose emission probabilities are random perturbations of the symbol ``frequencies``."""
        emissions = frequencies[:, None] * np.random.default_rng(seed).lognormal(
            size=(len(frequencies), num_states)
        )
        transitions = (
            _INITIAL_STAY * np.eye(num_states) + (1 - _INITIAL_STAY) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray
    ) -> HiddenMarkovChain:
        """Estimate a smoothed model from summed ``expected_counts`` (the Baum-Welch M-step)."""
        emission_counts, start_counts, transition_counts = np.split(
            counts, [len(frequencies), len(frequencies) + 1]
        )
        emissions = emission_counts + _EMISSION_PRIOR * frequencies[:, None]
        start = start_counts[0] + _TRANSITION_PRIOR
        transitions = transition_counts + _TRANSITION_PRIOR
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(start / start.sum(), transitions, emissions / emissions.sum(axis=0))

    def log10_likelihoods(self, lengths: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Compute each sequence's exact log10 likelihood by summing the logs of its forward scaling factors."""
        order = np.argsort(-lengths)
        totals = np.zeros(len(lengths))
        for _, _, scales in self._forward(
            sizes_to_offsets(lengths)[order], lengths[order], symbols
        ):
            totals[: len(scales)] += np.log10(scales)
        return totals[np.argsort(order)]

    def expected_counts(self, lengths: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Compute the expected counts for the sequences (the Baum-Welch E-step), with one column per state.

        The rows are emission counts for each symbol, then start counts, then transition counts for
        each source state. Counts are additive across sequences.
        """
        order = np.argsort(-lengths)
        steps = list(
            self._forward(sizes_to_offsets(lengths)[order], lengths[order], symbols)
        )
        transition_weights = np.zeros_like(self.transitions)
        backward_message = np.zeros((0, len(self.start)))
        for observations, state_probs, scales in reversed(steps):
            transition_weights += (
                state_probs[: len(backward_message)].T @ backward_message
            )
            backward = np.ones_like(state_probs)
            backward[: len(backward_message)] = backward_message @ self.transitions.T
            state_probs *= backward
            backward_message = (
                self.emissions.take(observations, axis=0) * backward / scales[:, None]
            )
        observations, posteriors = (
            np.concatenate([step[i] for step in steps]) for i in (0, 1)
        )
        emission_counts = np.column_stack(
            [
                np.bincount(observations, weights, len(self.emissions))
                for weights in posteriors.T
            ]
        )
        return np.vstack(
            [
                emission_counts,
                steps[0][1].sum(axis=0),
                transition_weights * self.transitions,
            ]
        )

    def _forward(
        self, starts: np.ndarray, lengths: np.ndarray, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run the forward algorithm, yielding each step's observations, filtered state probabilities and scaling factors."""
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        predicted_probs = np.tile(self.start, (len(lengths), 1))
        ones = np.ones(len(self.start))
        for step, num_active in enumerate(active_counts.tolist()):
            observations = symbols[starts[:num_active] + step].astype(np.intp)
            state_probs = self.emissions.take(observations, axis=0)
            state_probs *= predicted_probs[:num_active]
            scales = state_probs @ ones
            state_probs /= scales[:, None]
            predicted_probs = state_probs @ self.transitions
            yield observations, state_probs, scales
