"""Best label sequences of many texts at once."""

from __future__ import annotations

import numpy as np


def viterbi(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The label of each item on its sequence's best path.

    ``scores`` (items x labels) holds all sequences one after another, ``starts``
    where each begins and, last, the number of items; ``moves[i, j]`` is added when
    label ``j`` follows ``i``.  Ties go to the smaller label.  All sequences take
    each step together, the long ones on their own at the end.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = starts[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
    came_from = np.zeros(scores.shape, np.int8)
    total = np.zeros((len(begin), scores.shape[1]))
    for t, n in enumerate(active):
        at = begin[:n] + t
        if t:
            reach = total[:n, :, None] + moves
            came_from[at] = reach.argmax(1)
            total[:n] = reach.max(1)
        total[:n] += scores[at]
    labels = np.zeros(len(scores), np.int8)
    now = total.argmax(1).astype(np.int8)
    for t in range(len(active) - 1, -1, -1):
        at = begin[:active[t]] + t
        labels[at] = now[:active[t]]
        now[:active[t]] = came_from[at, now[:active[t]]]
    return labels
