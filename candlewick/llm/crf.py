"""Batched forward-backward inference for a linear-chain conditional random field.

`emissions` holds each word's potential for each label, `transitions` holds the potential for each
pair of consecutive labels, and sequence `i` has the words `offsets[i]:offsets[i + 1]`.
"""

import numpy as np

from candlewick.llm import arrays

# Potentials lie between exp(-MAX_SCORE_RANGE) and 1, so messages only need rescaling every few steps.
MAX_SCORE_RANGE = 30.0
_RESCALE_INTERVAL = 8


def compute_potentials(scores: np.ndarray, axis: int | None = None) -> np.ndarray:
    shifted_scores = scores - scores.max(axis=axis, keepdims=True)
    return np.exp(np.maximum(shifted_scores, -MAX_SCORE_RANGE), dtype=np.float64)


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the marginal probability of each label at each word, given the whole sequence."""
    forward, backward = _forward_backward(emissions, transitions, offsets)
    forward *= emissions
    forward *= backward
    return _normalise_rows(forward)


def compute_expectations(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the label marginals (see `compute_marginals`) and the expected transition counts."""
    forward, backward = _forward_backward(emissions, transitions, offsets)
    successor_indices = (
        np.flatnonzero(np.diff(arrays.offsets_to_segment_ids(offsets)) == 0) + 1
    )
    left = _normalise_rows((forward * emissions)[successor_indices - 1])
    right = _normalise_rows((backward * emissions)[successor_indices])
    normalisers = np.einsum("ij,ij->i", left @ transitions, right)
    transition_counts = transitions * (left.T @ (right / normalisers[:, None]))
    return _normalise_rows(forward * emissions * backward), transition_counts


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= (matrix @ np.ones(matrix.shape[1]))[:, None]
    return matrix


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each word's unnormalised forward and backward messages, excluding its own emission."""
    lengths = np.diff(offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = arrays.lengths_to_offsets(active_counts)
    sequence_ranks = np.repeat(length_ranks, lengths)
    forward_steps = arrays.ranges(0, lengths)
    backward_steps = np.repeat(lengths - 1, lengths) - forward_steps
    return (
        _propagate_messages(
            emissions,
            transitions,
            step_offsets,
            step_offsets[forward_steps] + sequence_ranks,
        ),
        _propagate_messages(
            emissions,
            transitions.T.copy(),
            step_offsets,
            step_offsets[backward_steps] + sequence_ranks,
        ),
    )


def _propagate_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    step_offsets: np.ndarray,
    packed_indices: np.ndarray,
) -> np.ndarray:
    """Propagate messages along all sequences in one batch.

    `packed_indices` maps words to a time-major layout, longest sequence first, so that each step is
    a single matrix product over the sequences that are still active.
    """
    order = np.empty_like(packed_indices)
    order[packed_indices] = np.arange(len(packed_indices))
    emissions = emissions.take(order, axis=0)
    messages = np.ones_like(emissions)
    starts = step_offsets.tolist()
    for step, (previous_start, start, end) in enumerate(
        zip(starts, starts[1:], starts[2:])
    ):
        active = slice(previous_start, previous_start + end - start)
        step_messages = np.dot(
            messages[active] * emissions[active], transitions, out=messages[start:end]
        )
        if step % _RESCALE_INTERVAL == 0:
            _normalise_rows(step_messages)
    return messages.take(packed_indices, axis=0)
