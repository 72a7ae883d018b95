"""Scaled forward and forward-backward algorithms (Rabiner, 1989), vectorized over a batch of sequences.

Supports both hidden Markov models and linear-chain random fields: a path's weight is the product of its start weight,
its transition weights and its state potential at each position. All weights must be positive.

Sequences advance in lockstep, so one long sequence would leave NumPy operating on single columns. In that case they
are split into chunks, and each chunk's transfer matrix propagates exact messages across chunk boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from logweir.llm.arrays import lengths_to_offsets, segment_ids

# Maps positions to a newly allocated array of shape (n_states, n_positions).
Potentials = Callable[[np.ndarray], np.ndarray]

# Maximum chunk length and target average columns per step. Sequences are split only to reach that target.
_SECTION = 384
_WIDE_ENOUGH = 150


class Posterior(NamedTuple):
    """State ``marginals`` at all ``positions`` (in arbitrary order), conditioned on the full sequences.

    ``starts`` and ``transitions`` are the expected start and transition counts, summed over all sequences.
    """

    positions: np.ndarray
    marginals: np.ndarray
    starts: np.ndarray
    transitions: np.ndarray

    def of_state(self, state: int) -> np.ndarray:
        """Return the marginals for one state, ordered by position."""
        ordered = np.empty(len(self.positions))
        ordered[self.positions] = self.marginals[state]
        return ordered


class ForwardPass:
    """Forward pass over the sequences delimited by ``offsets``.

    ``log_weights`` holds the natural log of each sequence's total path weight, or 0 for an empty sequence.
    Messages use the precision of the input weights; sums over positions use double precision.
    """

    def __init__(
        self,
        start: np.ndarray,
        transition: np.ndarray,
        potentials: Potentials,
        offsets: np.ndarray,
    ):
        self._transition = transition
        max_length = np.diff(offsets).max(initial=1)
        target_steps = max(offsets[-1] // _WIDE_ENOUGH, math.isqrt(max_length))
        chunk_size = (
            max_length if max_length <= target_steps else min(target_steps, _SECTION)
        )
        chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // chunk_size))
        sequence_ids = segment_ids(chunk_offsets)
        self._ordinal = np.arange(len(sequence_ids)) - chunk_offsets[sequence_ids]
        chunk_starts = offsets[sequence_ids] + self._ordinal * chunk_size
        lengths = np.minimum(offsets[sequence_ids + 1] - chunk_starts, chunk_size)
        by_ordinal = np.split(
            np.argsort(self._ordinal, kind="stable"),
            np.cumsum(np.bincount(self._ordinal)),
        )
        self._continuing = by_ordinal[1:-1]

        self._transfers = np.empty((*transition.shape, len(sequence_ids)), start.dtype)
        is_split = np.diff(chunk_offsets)[sequence_ids] > 1
        self._transfers[:, :, is_split] = _transfer_matrices(
            transition, potentials, chunk_starts[is_split], lengths[is_split]
        )
        # Forward messages at the start of each chunk and at the end of the previous chunk.
        priors = np.repeat(start[:, None], len(sequence_ids), axis=1)
        self._reached = []
        for chunk_ids in self._continuing:
            prev_alpha = np.einsum(
                "ib,ijb->jb",
                priors[:, chunk_ids - 1],
                self._transfers[:, :, chunk_ids - 1],
            )
            self._reached.append(prev_alpha / prev_alpha.sum(axis=0))
            priors[:, chunk_ids] = transition.T @ self._reached[-1]

        self._order, self._steps = _schedule_sections(chunk_starts, lengths)
        self._messages = np.empty((len(start), offsets[-1]), start.dtype)
        self._alphas = np.split(
            self._messages,
            np.cumsum([len(step) for step in self._steps], dtype=int),
            axis=1,
        )
        prior = priors.take(self._order, axis=1)
        log_scales = np.zeros(len(sequence_ids))
        self._scaled = []
        for positions, alpha in zip(self._steps, self._alphas):
            emissions = potentials(positions)
            joint = prior[:, : len(positions)] * emissions
            scale = 1 / np.add.reduce(joint)
            prior = transition.T @ np.multiply(joint, scale, out=alpha)
            self._scaled.append(np.multiply(emissions, scale, out=emissions))
            log_scales[: len(positions)] -= np.log(scale)
        self.log_weights = np.bincount(
            sequence_ids[self._order], log_scales, len(offsets) - 1
        )

    def posterior(self) -> Posterior:
        """Run the backward pass. Call this only once: it overwrites the forward messages with the marginals."""
        transition = self._transition
        end_betas = np.ones_like(self._transfers[0])
        pair_weights = np.zeros(transition.shape)
        for chunk_ids, prev_alpha in zip(
            reversed(self._continuing), reversed(self._reached)
        ):
            weighted_beta = np.einsum(
                "ijb,jb->ib", self._transfers[:, :, chunk_ids], end_betas[:, chunk_ids]
            )
            weighted_beta /= (prev_alpha * (transition @ weighted_beta)).sum(axis=0)
            end_betas[:, chunk_ids - 1] = transition @ weighted_beta
            pair_weights += prev_alpha @ weighted_beta.T

        beta = end_betas.take(self._order, axis=1)
        marginals = self._messages
        for step in reversed(range(len(self._steps))):
            active_beta = beta[:, : len(self._steps[step])]
            self._alphas[step] *= active_beta
            if step:
                weighted_beta = self._scaled.pop() * active_beta
                pair_weights += (
                    self._alphas[step - 1][:, : weighted_beta.shape[1]]
                    @ weighted_beta.T
                )
                np.matmul(transition, weighted_beta, out=active_beta)
        starts = marginals[:, : len(self._order)] @ (self._ordinal[self._order] == 0)
        return Posterior(
            np.concatenate([np.empty(0, np.int64), *self._steps]),
            marginals,
            starts,
            transition * pair_weights,
        )


def _schedule_sections(
    chunk_starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the chunk indices by descending length, and the positions of the chunks still active at each step."""
    order = np.argsort(-lengths, kind="stable")
    chunk_starts, widths = chunk_starts[order], np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    )
    return order, [
        chunk_starts[:width] + step for step, width in enumerate(widths.tolist())
    ]


def _transfer_matrices(
    transition: np.ndarray,
    potentials: Potentials,
    chunk_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compute each chunk's total path weight from every first state to every last state, up to a scale factor."""
    (order, steps), n_states = _schedule_sections(chunk_starts, lengths), len(
        transition
    )
    # Indexed by (last state, first state, chunk) so that each step is a single matrix multiplication.
    active = np.repeat(
        np.eye(n_states, dtype=transition.dtype)[:, :, None], len(order), axis=2
    )
    finished = np.empty_like(active)
    for step, positions in enumerate(steps):
        width = len(positions)
        finished[:, :, width : active.shape[2]] = active[:, :, width:]
        emissions = potentials(positions) / np.add.reduce(active[:, 0, :width])
        if step:
            active = (transition.T @ active.reshape(n_states, -1)).reshape(active.shape)
        active = active[:, :, :width]
        active *= emissions[:, None]
    finished[:, :, : active.shape[2]] = active
    return finished.transpose(1, 0, 2)[:, :, np.argsort(order)]
