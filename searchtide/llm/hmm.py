"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

Sequences are batched, longest first, so that each time step is one matrix multiplication. Each
step has a fixed overhead, so pass as many sequences per call as memory allows.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np

from searchtide.llm.batches import sizes_to_offsets, slice_by_size, ranges
from searchtide.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_TRANSITION_PRIOR = 0.1
_EMISSION_PRIOR = 1.0
_PART_SYMBOLS = 1 << 18
_TALLY_ROWS = 1 << 12


class Hmm(NamedTuple):
    """The initial state, transition and emission probabilities of a hidden Markov model."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def starting_point(cls, counts: np.ndarray) -> Hmm:
        """Initialize a model with strong self-transitions and noisy emissions from ``counts``.

        ``counts`` has one row of symbol counts per state.
        """
        num_states = len(counts)
        noise = np.random.default_rng(0).lognormal(sigma=0.3, size=counts.shape)
        background = _normalize_rows(counts.sum(axis=0) + _EMISSION_PRIOR)
        emissions = (_normalize_rows(counts + background) + 0.01 * background) * noise
        transitions = 0.99 * np.eye(num_states) + 0.01 / num_states
        return cls(
            np.full(num_states, 1 / num_states), transitions, _normalize_rows(emissions)
        )

    @property
    def size(self) -> int:
        return sum(params.size for params in self)

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence concatenated in ``symbols``.

        The forward vector is renormalized before it can underflow, so sequences can be any length.
        The likelihood is the product of the scaling factors and the final forward vector's sum.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = sizes_to_offsets(lengths)[order]
        emissions = np.ascontiguousarray(self.emissions.T)
        forward = np.tile(self.initial, (len(lengths), 1))
        log_scales = np.zeros(len(lengths))
        predicted = self.initial[None]
        rescale_interval = self._safe_steps()
        for step, num_active in enumerate(_count_active_sequences(lengths).tolist()):
            step_emissions = emissions.take(
                symbols[step:].take(starts[:num_active]), axis=0
            )
            alpha = np.multiply(
                step_emissions, predicted[:num_active], forward[:num_active]
            )
            if step % rescale_interval == 0:
                scale = alpha.sum(axis=1)
                alpha /= scale[:, None]
                log_scales[:num_active] += np.log10(scale)
            predicted = alpha.dot(self.transitions)
        return (log_scales + np.log10(forward.sum(axis=1)))[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run the E-step, returning each parameter's expected count in a vector of ``size``."""
        emissions = np.ascontiguousarray(self.emissions.T, np.float32)
        initial_counts = np.zeros(self.initial.shape)
        transition_counts = np.zeros(self.transitions.shape)
        emission_counts = np.zeros(emissions.shape)
        capacity = lengths.max(initial=_PART_SYMBOLS)
        workspace = np.empty(
            (2, min(capacity, len(symbols)), len(initial_counts)), np.float32
        )
        # A batch takes as many steps as its longest sequence, so group sequences by length.
        order = np.argsort(-lengths, kind="stable")
        starts = sizes_to_offsets(lengths)[order]
        lengths = lengths[order]
        for batch in slice_by_size(lengths, _PART_SYMBOLS):
            time_major_symbols = symbols[
                _time_major_indices(starts[batch], lengths[batch])
            ]
            emission_probs, posteriors = workspace[:, : len(time_major_symbols)]
            # In the default mode, ``take`` would write to a temporary copy of ``out`` first.
            emissions.take(time_major_symbols, axis=0, out=emission_probs, mode="clip")
            transition_counts += self._forward_backward(
                emission_probs, posteriors, lengths[batch]
            )
            initial_counts += posteriors[: len(lengths[batch])].sum(
                axis=0, dtype=np.float64
            )
            _scatter_add_rows(emission_counts, time_major_symbols, posteriors)
        return np.concatenate(
            [initial_counts, transition_counts.ravel(), *emission_counts.T]
        )

    def reestimated(self, counts: np.ndarray) -> Hmm:
        """Run the M-step on summed ``expected_counts``, smoothing with small priors."""
        num_states = len(self.initial)
        initial_counts, transition_counts, emission_counts = np.split(
            counts, [num_states, num_states + num_states * num_states]
        )
        emission_counts = emission_counts.reshape(num_states, -1)
        state_weights = _normalize_rows(emission_counts.sum(axis=1) + _TRANSITION_PRIOR)
        return Hmm(
            _normalize_rows(initial_counts + _TRANSITION_PRIOR),
            _normalize_rows(
                transition_counts.reshape(num_states, num_states) + _TRANSITION_PRIOR
            ),
            _normalize_rows(emission_counts + _EMISSION_PRIOR * state_weights[:, None]),
        )

    def _forward_backward(
        self, emission_probs: np.ndarray, posteriors: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Write per-token state probabilities to ``posteriors``; return expected transition counts.

        ``emission_probs`` holds each token's emission probabilities and is overwritten. Both arrays
        are in ``_time_major_indices`` order, so each step works in place on contiguous memory.
        """
        transitions = self.transitions.astype(np.float32)
        transitions_t = transitions.T.copy()
        ones = np.ones_like(transitions)
        step_bounds = list(
            itertools.pairwise(
                sizes_to_offsets(_count_active_sequences(lengths)).tolist()
            )
        )
        predicted = self.initial.astype(np.float32)[None]
        for start, end in step_bounds:
            step_emissions = emission_probs[start:end]
            alpha = np.multiply(
                step_emissions, predicted[: end - start], posteriors[start:end]
            )
            scale = alpha.dot(ones)
            alpha /= scale
            step_emissions /= scale
            predicted = alpha.dot(transitions)

        transition_counts = np.zeros(transitions.shape)
        next_weighted_beta = emission_probs[:0]
        for start, end in reversed(step_bounds):
            continuing_rows = slice(start, start + len(next_weighted_beta))
            alpha = posteriors[continuing_rows]
            step_emissions = emission_probs[continuing_rows]
            beta = next_weighted_beta.dot(transitions_t)
            transition_counts += alpha.T.dot(next_weighted_beta).astype(np.float64)
            alpha *= beta
            step_emissions *= beta
            next_weighted_beta = emission_probs[start:end]
        return transition_counts * transitions

    def _safe_steps(self) -> int:
        """Return how many steps a float64 forward vector can take without rescaling.

        In the worst case, a step multiplies the vector's sum by the smallest transition probability
        and the symbol's largest emission probability. One step is kept as a safety margin, so a
        component underflows only if it is too small to affect the next step.
        """
        float_info = np.finfo(np.float64)
        min_step_factor = np.clip(
            self.transitions.min() * self.emissions.max(axis=0).min(),
            float_info.tiny,
            0.5,
        )
        return max(
            int(np.log(float_info.tiny / float_info.eps) / np.log(min_step_factor)) - 1,
            1,
        )


def _count_active_sequences(lengths: np.ndarray) -> np.ndarray:
    """Return the number of sequences that have a symbol at each time step."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]


def _time_major_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return symbol indices in time-major order. ``lengths`` must be sorted descending."""
    active_counts = _count_active_sequences(lengths)
    return starts[ranges(0, active_counts)] + np.repeat(
        np.arange(len(active_counts)), active_counts
    )


def _scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, rows: np.ndarray
) -> None:
    """Add ``rows`` to float64 ``totals`` column by column, as ``np.add.at`` is only fast in 1-D."""
    # Viewing the data as complex numbers adds two columns per call.
    view_dtype = np.float64 if totals.shape[1] % 2 else np.complex128
    for start in range(0, len(rows), _TALLY_ROWS):
        chunk = slice(start, start + _TALLY_ROWS)
        chunk_indices = indices[chunk].astype(np.intp)
        values = rows[chunk].astype(np.float64)
        for total, column in zip(totals.view(view_dtype).T, values.view(view_dtype).T):
            np.add.at(total, chunk_indices, column)


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
