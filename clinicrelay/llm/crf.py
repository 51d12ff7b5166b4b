"""A linear-chain conditional random field (CRF) with binary labels, in NumPy.

See Lafferty, McCallum and Pereira, 2001. With two labels, each forward or backward message is a
scalar, the log odds of label 1. Message passing is vectorised across sequences at each position.
"""

from dataclasses import dataclass

import numpy as np

from clinicrelay.llm.arrays import Ragged, positions_within_rows
from clinicrelay.llm.training import Adam, sigmoid

_STEPS, _RATE, _PENALTY = 150, 0.1, 1.0


@dataclass(frozen=True)
class LinearChainCRF:
    """The parameters of a binary linear-chain CRF.

    The emission score of label 1 is ``features @ weights``. The transition score from label ``a``
    to label ``b`` is ``transitions[a, b]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, sequences: Ragged) -> np.ndarray:
        """Return the probability of label 1 at each position in sequences of feature vectors."""
        emissions, forward, backward = self._messages(sequences)
        return sigmoid(forward + backward - emissions)

    def gradients(self, sequences: Ragged, labels: np.ndarray) -> list[np.ndarray]:
        """Return the negative log-likelihood gradients: expected minus observed feature counts."""
        emissions, forward, backward = self._messages(sequences)
        edge_ends = np.flatnonzero(positions_within_rows(sequences.lengths()))
        alpha = forward[edge_ends - 1]
        beta = backward[edge_ends]
        pair_scores = np.stack([0 * beta, beta, alpha, alpha + beta])
        pair_scores += self.transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
        observed = np.bincount(
            2 * labels[edge_ends - 1] + labels[edge_ends], minlength=4
        )
        errors = sigmoid(forward + backward - emissions) - labels
        return [
            np.einsum("i,ij", errors, sequences.values),
            (expected - observed).reshape(2, 2),
        ]

    def _messages(self, sequences: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return emission, forward and backward log odds. Both messages include the emission."""
        emissions = np.einsum("ij,j", sequences.values, self.weights)
        lengths = sequences.lengths()
        forward = _pass_messages(
            emissions, sequences.offsets[:-1], lengths, 1, self.transitions
        )
        backward = _pass_messages(
            emissions, sequences.offsets[1:] - 1, lengths, -1, self.transitions.T
        )
        return emissions, forward, backward


def fit_crf(sequences: Ragged, labels: np.ndarray) -> LinearChainCRF:
    """Maximise the likelihood with a Gaussian prior (L2 penalty). Empty input gives zero weights."""
    model = LinearChainCRF(np.zeros(sequences.values.shape[1]), np.zeros((2, 2)))
    parameters = [model.weights, model.transitions]
    optimiser = Adam(parameters, _RATE)
    for _ in range(_STEPS):
        gradients = zip(model.gradients(sequences, labels), parameters)
        optimiser.descend(
            [gradient + _PENALTY * parameter for gradient, parameter in gradients]
        )
    return model


def _pass_messages(
    emissions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    direction: int,
    transitions: np.ndarray,
) -> np.ndarray:
    messages = emissions.copy()
    for step in range(1, lengths.max(initial=0)):
        starts = starts[lengths > step]
        lengths = lengths[lengths > step]
        positions = starts + direction * step
        incoming = np.logaddexp(
            transitions[0], messages[positions - direction, None] + transitions[1]
        )
        messages[positions] += incoming[:, 1] - incoming[:, 0]
    return messages
