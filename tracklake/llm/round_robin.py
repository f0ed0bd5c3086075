"""Deficit round-robin scheduling over token queues, able to start at any window.

A queue's deficit is its cumulative target minus the tokens consumed from it so far. Every window is
one round: each queue's deficit grows by its quantum (its target share of the window), and the queue
is allocated that deficit in whole tokens. The fractional remainder carries over to the next round.
"""

from dataclasses import dataclass

import numpy as np


def _apportion(amount: int, weights: list[int]) -> list[int]:
    """Split ``amount`` in proportion to ``weights``, keeping each share monotonic in ``amount``."""
    shares = [0] * len(weights)
    remaining_weight = sum(weights)
    for index in sorted(range(len(weights)), key=lambda index: -weights[index]):
        if weights[index]:
            shares[index] = (2 * amount * weights[index] + remaining_weight) // (
                2 * remaining_weight
            )
            amount = amount - shares[index]
            remaining_weight = remaining_weight - weights[index]
    return shares


@dataclass(frozen=True)
class Mixture:
    """Target queue proportions. Each row of ``knots`` holds cumulative token counts per queue.

    The first row is zero and the last holds the queue lengths. Proportions are constant between
    consecutive rows, and ``positions`` holds the row sums.
    """

    knots: np.ndarray
    positions: np.ndarray

    @classmethod
    def through(cls, knots: np.ndarray) -> "Mixture":
        knots = np.vstack([np.zeros(knots.shape[1], np.int64), knots])
        positions, unique_indices = np.unique(knots.sum(1), return_index=True)
        return cls(knots[unique_indices], positions)

    @classmethod
    def by_weight(cls, lengths: np.ndarray, weights: np.ndarray) -> "Mixture":
        """Mix by weight, redistributing exhausted queues' shares. Unweighted queues come last."""
        queues = np.flatnonzero(weights > 0)
        return cls.by_source_weight(lengths, queues, lengths[queues], weights[queues])

    @classmethod
    def by_source_weight(
        cls,
        lengths: np.ndarray,
        queues: np.ndarray,
        token_counts: np.ndarray,
        weights: np.ndarray,
    ) -> "Mixture":
        """Like :meth:`by_weight`, but sources may share ``queues`` and are exhausted separately."""
        knots = [
            np.bincount(
                queues,
                np.minimum(np.rint(exhaustion_time * weights), token_counts),
                len(lengths),
            )
            for exhaustion_time in np.unique(token_counts / weights)
        ]
        return cls.through(np.vstack([*knots, lengths]).astype(np.int64))

    @property
    def total(self) -> int:
        return int(self.positions[-1])

    def _stretch(self, position: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the start knot, delta and offset within the interval containing ``position``."""
        knot_index = (
            min(self.positions.searchsorted(position, "right"), len(self.positions) - 1)
            - 1
        )
        start = self.knots[knot_index]
        return (
            start,
            self.knots[knot_index + 1] - start,
            position - int(self.positions[knot_index]),
        )

    def due(self, position: int) -> np.ndarray:
        """Return each queue's cumulative token target once ``position`` tokens are packed."""
        start, delta, offset = self._stretch(position)
        return start + delta * (offset / delta.sum())

    def given(self, position: int) -> np.ndarray:
        """Return :meth:`due` in whole tokens, used as the queue offsets at a partition boundary.

        Adjacent partitions compute this independently. The difference from the exact target is the
        deficit carried from one partition to the next.
        """
        start, delta, offset = self._stretch(min(position, self.total))
        return start + _apportion(offset, delta.tolist())

    def rounds(self, start: int, end: int, window: int) -> np.ndarray:
        """Return each queue's token allocation for every window between ``start`` and ``end``."""
        end = min(end, self.total)
        consumed = self.given(start)
        limit = self.given(end)
        allocations = []
        for position in range(start, end, window):
            capacity = min(window, end - position)
            deficit = self.due(position + capacity) - consumed
            available = limit - consumed
            allocation = np.minimum(np.maximum(deficit, 0).astype(np.int64), available)
            # Assign capacity left by rounding to the queues with the largest remaining deficit.
            # If the window is over-allocated, take tokens back from those with the smallest.
            while remainder := capacity - int(allocation.sum()):
                step = 1 if remainder > 0 else -1
                eligible = np.flatnonzero(
                    allocation < available if remainder > 0 else allocation > 0
                )
                order = np.argsort(
                    step * (allocation - deficit)[eligible], kind="stable"
                )
                allocation[eligible[order[: abs(remainder)]]] += step
            consumed = consumed + allocation
            allocations.append(allocation)
        return np.array(allocations)
