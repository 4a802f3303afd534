"""Forward-backward algorithm for linear chains of any length, vectorised over all positions in a batch."""

import numpy as np

LANE_STEPS = 64


def _forward_messages(
    potentials: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position, as a (labels, positions) matrix.

    Positions are split into lanes of ``LANE_STEPS`` that are processed in parallel. Each lane starts from an estimate
    of the previous lane's outgoing message, and the sweep repeats until the estimates converge. The influence of
    earlier positions decays quickly, so two sweeps are almost always enough; at worst one lane converges per sweep.
    """
    num_labels, num_positions = potentials.shape
    padding = -num_positions % LANE_STEPS
    lanes = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1).reshape(
        num_labels, -1, LANE_STEPS
    )
    lanes = np.ascontiguousarray(lanes.transpose(2, 0, 1))
    reset_indices = [
        np.flatnonzero(step)
        for step in np.pad(starts, (0, padding)).reshape(-1, LANE_STEPS).T
    ]
    messages = np.empty_like(lanes)
    initial_messages = np.ones_like(lanes[0])
    for _ in range(lanes.shape[2]):
        message = initial_messages.copy()
        for step in range(LANE_STEPS):
            message[:, reset_indices[step]] = 1
            messages[step] = message
            message *= lanes[step]
            message = transitions.T @ (message / message.sum(axis=0))
        if np.allclose(message[:, :-1], initial_messages[:, 1:], rtol=1e-4, atol=0):
            break
        initial_messages[:, 1:] = message[:, :-1]
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_positions]


class LinearChainBatch:
    """Concatenated linear chains, with emission scores per label and position and transition scores per label pair."""

    def __init__(
        self, scores: np.ndarray, starts: np.ndarray, transition_scores: np.ndarray
    ):
        potentials = np.exp(scores - scores.max(axis=0))
        self.starts = starts
        self.transitions = np.exp(transition_scores - transition_scores.max())
        self.forward = potentials * _forward_messages(
            potentials, starts, self.transitions
        )
        self.from_right = _forward_messages(
            potentials[:, ::-1], np.roll(starts, -1)[::-1], self.transitions.T
        )[:, ::-1]
        self.potentials = potentials

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self.forward * self.from_right
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        non_start_indices = np.flatnonzero(~self.starts)
        left = self.forward[:, non_start_indices - 1]
        right = (self.potentials * self.from_right)[:, non_start_indices]
        normalisers = (left * (self.transitions @ right)).sum(axis=0)
        return self.transitions * ((left / normalisers) @ right.T)
