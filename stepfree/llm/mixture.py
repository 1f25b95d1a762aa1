"""Deficit round-robin allocation of tokens from per-source queues to training windows."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np

_HALF = Fraction(1, 2)


class Mixture:
    """Schedules queues with the given ``token_counts`` in proportion to ``weights``.

    When a queue is exhausted, its share is redistributed to the others, so every token is served
    and only the last window can be partial.
    """

    def __init__(
        self, token_counts: Sequence[int], weights: Sequence[float], window: int
    ):
        if not all(0 < weight < math.inf for weight in weights):
            raise ValueError(
                "Weights must be positive; filter out a source that is not wanted."
            )
        self.tokens = np.array(token_counts, np.int64)
        self.weights = np.array(weights, float)
        self.window = window
        self.total = sum(token_counts)
        self.windows = -(-self.total // window)
        # Fluid model: each queue drains at a rate equal to its weight until it is empty.
        self._times = np.unique([0, *(self.tokens / self.weights)])
        self._amounts = self._served_at(self._times).sum(axis=1)

    def grants(self, start: int, end: int) -> np.ndarray:
        """Return each queue's token allocation for every window in [``start``, ``end``).

        In each window, a queue's deficit grows by its quantum and the integer part is granted. Any
        rounding remainder is distributed by deficit, and unused deficit carries over to the next
        window. Initial deficits account for all earlier windows, so window ranges can be computed
        independently in separate tasks.
        """
        offsets = np.minimum(np.arange(start, end + 1) * self.window, self.total)
        quotas = self.entitlement(offsets)
        already_served = self.served_before(start)
        deficits = quotas[0] - already_served
        backlog = self.served_before(end) - already_served
        grants = np.zeros((end - start, len(self.tokens)), np.int64)
        for grant, quanta, capacity in zip(
            grants, np.diff(quotas, axis=0), np.diff(offsets)
        ):
            deficits += quanta
            grant[:] = np.minimum(np.maximum(deficits, 0), backlog)
            while remainder := capacity - grant.sum():
                step = np.sign(remainder)
                eligible = np.flatnonzero(
                    grant < backlog if remainder > 0 else grant > 0
                )
                order = np.argsort(step * (grant - deficits)[eligible], kind="stable")
                grant[eligible[order[: abs(remainder)]]] += step
            deficits -= grant
            backlog -= grant
        return grants

    def entitlement(self, offsets: np.ndarray) -> np.ndarray:
        """Return each queue's unrounded share of the first n tokens, for each n in ``offsets``."""
        return self._served_at(np.interp(offsets, self._amounts, self._times))

    def served_before(self, window: int) -> np.ndarray:
        """Return the number of tokens served from each queue before ``window``.

        This is the boundary state between consecutive window ranges. Shares are rounded with the
        Sainte-Laguë method, which preserves the total and never reduces a queue's allocation as
        the total grows.
        """
        offset = min(window * self.window, self.total)
        time = Fraction(
            np.interp(max(offset - len(self.tokens), 0), self._amounts, self._times)
        )
        weights = list(map(Fraction, self.weights))
        counts = self.tokens.tolist()
        served = [
            min(count, int(weight * time + _HALF))
            for weight, count in zip(weights, counts)
        ]

        def get_priority(queue: int) -> tuple:
            return (
                served[queue] == counts[queue],
                (served[queue] + _HALF) / weights[queue],
                queue,
            )

        heap = sorted(map(get_priority, range(len(served))))
        for _ in range(offset - sum(served)):
            queue = heap[0][-1]
            served[queue] += 1
            heapq.heapreplace(heap, get_priority(queue))
        return np.array(served, np.int64)

    def _served_at(self, times: np.ndarray) -> np.ndarray:
        return np.minimum(np.outer(times, self.weights), self.tokens)
