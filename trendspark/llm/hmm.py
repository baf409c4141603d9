"""Hidden Markov model training and scoring routines for the sequences in a single task.

Sequences are laid out in time-major order, longest first, so one matrix product advances them all.
Very long sequences are split into segments with exact forward and backward messages at their
boundaries. Results are therefore independent of the splits, and memory use of sequence length.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from trendspark.llm.batches import chunk_by_size, concat_ranges

# Approximate number of (token, state) probabilities held in memory per batch.
_CELLS_AT_ONCE = 1 << 23
_LONGEST_UNCUT = 1 << 15
_STRETCH_TOKENS = 1 << 9


class Hmm(NamedTuple):
    """Probabilities: ``start[state]``, ``transition[state, next]``, ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class _Segments(NamedTuple):
    """Contiguous token ranges, each within one sequence.

    ``before`` is the forward message: the distribution of the state preceding a segment given the
    earlier tokens, or zero at the start of a sequence. ``after`` is the backward message,
    proportional to the likelihood of the later tokens given the segment's last state.
    """

    sequences: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    before: np.ndarray
    after: np.ndarray


def initialize_model(frequencies: np.ndarray, states: int, seed: int) -> Hmm:
    """Create an HMM with sticky transitions, perturbing ``frequencies`` to break state symmetry."""
    rng = np.random.default_rng(seed)
    emission = frequencies[:, None] * rng.lognormal(0, 1, (len(frequencies), states))
    transition = 0.9 * np.eye(states) + 0.1 / states
    return Hmm(np.full(states, 1 / states), transition, emission / emission.sum(axis=0))


def reestimate_model(counts: np.ndarray, frequencies: np.ndarray) -> Hmm:
    """Run the M-step on summed ``expected_counts``, smoothing to avoid zero probabilities."""
    states = counts.shape[1]
    transitions = counts[: states + 1] + 0.1
    transitions /= transitions.sum(axis=1, keepdims=True)
    emission = counts[states + 1 :] + 0.1 * len(frequencies) * frequencies[:, None]
    return Hmm(transitions[0], transitions[1:], emission / emission.sum(axis=0))


def log10_likelihoods(
    model: Hmm, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the exact log10 likelihood of each non-empty sequence delimited by ``offsets``."""
    totals = np.zeros(len(offsets) - 1)
    for segments in _batch_segments(model, symbols, offsets):
        segment_ids, positions, step_offsets = _step_order(
            segments.starts, segments.lengths
        )
        scales = _forward(model, symbols[positions], step_offsets, segments.before)[1]
        totals += np.bincount(
            segments.sequences[segment_ids], np.log10(scales), len(totals)
        )
    return totals


def expected_counts(model: Hmm, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Run the Baum-Welch E-step, returning start, transition and emission counts stacked by row."""
    return sum(
        _segment_expected_counts(model, symbols, segments)
        for segments in _batch_segments(model, symbols, offsets)
    )


def _batch_segments(
    model: Hmm, symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[_Segments]:
    """Yield size-bounded batches of segments covering all tokens, longest segment first."""
    lengths = np.diff(offsets)
    states = len(model.start)
    unsplit_ids = np.flatnonzero(lengths <= _LONGEST_UNCUT)
    shape = (len(unsplit_ids), states)
    parts = [
        _Segments(
            unsplit_ids,
            offsets[unsplit_ids],
            lengths[unsplit_ids],
            np.zeros(shape),
            np.ones(shape),
        )
    ]
    for sequence_id in np.flatnonzero(lengths > _LONGEST_UNCUT):
        parts.append(
            _split_sequence(
                model, symbols, sequence_id, *offsets[sequence_id : sequence_id + 2]
            )
        )

    segments = _Segments(*map(np.concatenate, zip(*parts)))
    longest_first = np.argsort(-segments.lengths, kind="stable")
    for chunk in chunk_by_size(
        segments.lengths[longest_first], _CELLS_AT_ONCE // states
    ):
        yield _Segments(*(field[longest_first[chunk]] for field in segments))


def _split_sequence(
    model: Hmm, symbols: np.ndarray, sequence_id: int, start: int, end: int
) -> _Segments:
    """Split a sequence into segments, chaining their transfer matrices to get boundary messages."""
    starts = np.arange(start, end, _STRETCH_TOKENS)
    states = len(model.start)
    lengths = np.minimum(end - starts, _STRETCH_TOKENS)
    transfer = np.eye(states) * model.emission[symbols[starts], None]
    for step in range(1, _STRETCH_TOKENS):
        active = transfer[: np.count_nonzero(lengths > step)]
        active[:] = active @ model.transition
        active *= model.emission[symbols[starts[: len(active)] + step], None]
        active /= active.sum(axis=(1, 2), keepdims=True)

    before = np.zeros((len(starts), states))
    after = np.ones((len(starts), states))
    prior = model.start
    for index in range(1, len(starts)):
        before[index] = _normalize(prior @ transfer[index - 1])
        prior = before[index] @ model.transition
        after[-1 - index] = _normalize(
            model.transition @ transfer[-index] @ after[-index]
        )
    return _Segments(np.full(len(starts), sequence_id), starts, lengths, before, after)


def _step_order(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return each token's segment and position in time-major order, and the time step offsets."""
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    segment_ids = concat_ranges(np.zeros_like(active_counts), active_counts)
    positions = starts[segment_ids] + np.repeat(
        np.arange(len(active_counts)), active_counts
    )
    return segment_ids, positions, [0, *np.cumsum(active_counts).tolist()]


def _forward(
    model: Hmm, symbols: np.ndarray, step_offsets: list[int], before: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's filtered state distribution and its probability given earlier tokens.

    Scaling by that probability at every step prevents underflow on long sequences.
    """
    beliefs = model.emission.take(symbols, axis=0)
    scales = np.empty((len(beliefs), 1))
    ones = np.ones((len(model.start), 1))
    prior = np.where(
        before.any(axis=1, keepdims=True), before @ model.transition, model.start
    )
    for start, end in pairwise(step_offsets):
        step_beliefs = beliefs[start:end]
        step_beliefs *= prior[: end - start]
        step_beliefs /= np.dot(step_beliefs, ones, out=scales[start:end])
        prior = np.dot(step_beliefs, model.transition)
    return beliefs, scales[:, 0]


def _segment_expected_counts(
    model: Hmm, symbols: np.ndarray, segments: _Segments
) -> np.ndarray:
    _, positions, step_offsets = _step_order(segments.starts, segments.lengths)
    beliefs = _forward(model, symbols[positions], step_offsets, segments.before)[0]
    last_indices = np.array(step_offsets)[segments.lengths - 1] + np.arange(
        step_offsets[1]
    )
    beliefs[last_indices] = _normalize(beliefs[last_indices] * segments.after)

    transition_weights = np.zeros_like(model.transition)
    for step in range(len(step_offsets) - 2, 0, -1):
        next_beliefs = beliefs[step_offsets[step] : step_offsets[step + 1]]
        transition_weights += _backward_step(
            model,
            beliefs[
                step_offsets[step - 1] : step_offsets[step - 1] + len(next_beliefs)
            ],
            next_beliefs,
        )
    first_beliefs = beliefs[: step_offsets[1]]
    is_continuation = segments.before.any(axis=1)
    transition_weights += _backward_step(
        model, segments.before[is_continuation], first_beliefs[is_continuation]
    )

    emission_counts = _sums_by_symbol(symbols[positions], beliefs, len(model.emission))
    return np.vstack(
        [
            first_beliefs[~is_continuation].sum(axis=0),
            transition_weights * model.transition,
            emission_counts,
        ]
    )


def _backward_step(
    model: Hmm, beliefs: np.ndarray, next_beliefs: np.ndarray
) -> np.ndarray:
    """Smooth the filtered ``beliefs`` in place, using the already smoothed ``next_beliefs``.

    Multiplying the result by the transition probabilities gives the expected transition counts.
    """
    posterior_ratio = next_beliefs / np.dot(beliefs, model.transition)
    transition_weights = np.dot(beliefs.T, posterior_ratio)
    beliefs *= np.dot(posterior_ratio, model.transition.T)
    return transition_weights


def _sums_by_symbol(
    symbols: np.ndarray, beliefs: np.ndarray, symbol_count: int
) -> np.ndarray:
    states, chunk_size = beliefs.shape[1], 1 << 15
    sums = np.zeros(symbol_count * states)
    for start in range(0, len(symbols), chunk_size):
        flat_indices = symbols[start : start + chunk_size, None].astype(
            np.intp
        ) * states + np.arange(states)
        sums += np.bincount(
            flat_indices.ravel(), beliefs[start : start + chunk_size].ravel(), len(sums)
        )
    return sums.reshape(symbol_count, states)


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
