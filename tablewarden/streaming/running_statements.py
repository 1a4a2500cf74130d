"""Sweep-line matching of each wait in a thread to its latest running statement, without comparing all pairs."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from math import inf
from typing import NamedTuple


class Event(NamedTuple):
    """A statement or wait with integer timestamps in a common unit. ``end`` is None for waits."""

    event_id: int
    start: int
    end: int | None
    collected: int


def match_waits_to_statements(
    events: Sequence[Event], reach: int
) -> Iterator[tuple[int, int]]:
    """Yield a (wait, statement) pair of indices into ``events`` for each matched wait.

    A wait matches the statement with the highest id below its own that spans the wait's start and was collected
    within ``reach`` of it. Events are processed by descending id, so each statement matches exactly the still-open
    (unmatched) waits in its bounds. Runs in O(n log n) regardless of the order of ids, starts and arrivals.
    """
    open_waits = _OpenWaitTree(
        {index: event for index, event in enumerate(events) if event.end is None}, reach
    )
    for index in sorted(
        range(len(events)),
        key=lambda index: (-events[index].event_id, events[index].end is None),
    ):
        if events[index].end is None:
            open_waits.open(index)
        else:
            yield from (
                (wait_index, index)
                for wait_index in open_waits.close_within(events[index])
            )


class _OpenWaitTree:
    """A segment tree whose nodes store the minimum and maximum arrival time of the open waits in their subtree.

    Leaves are sorted by arrival bucket, then by start time. A bucket is as wide as a statement's arrival window,
    so only one bound of that window applies within it, and a node that passes the range check contains a match.
    """

    def __init__(self, waits: dict[int, Event], reach: int):
        self.waits, self.reach = waits, reach
        sort_keys = {
            index: (wait.collected // (2 * reach), wait.start)
            for index, wait in waits.items()
        }
        self.places = sorted(sort_keys, key=sort_keys.get)
        self.keys = [sort_keys[index] for index in self.places]
        self.width = 1 << len(waits).bit_length()
        self.leaves = {
            index: self.width + leaf for leaf, index in enumerate(self.places)
        }
        self.first, self.last = [inf] * (2 * self.width), [-inf] * (2 * self.width)

    def open(self, index: int) -> None:
        self._set(
            self.leaves[index], self.waits[index].collected, self.waits[index].collected
        )

    def close_within(self, statement: Event) -> Iterator[int]:
        earliest = statement.collected - self.reach
        latest = statement.collected + self.reach
        for bucket in (earliest // (2 * self.reach), latest // (2 * self.reach)):
            low = bisect_left(self.keys, (bucket, statement.start))
            high = bisect_right(self.keys, (bucket, statement.end))
            stack = [(1, 0, self.width)] if low < high else []
            while stack:
                node, begin, end = stack.pop()
                if (
                    end <= low
                    or high <= begin
                    or self.last[node] < earliest
                    or latest < self.first[node]
                ):
                    continue
                if node >= self.width:
                    self._set(node, inf, -inf)
                    yield self.places[begin]
                else:
                    middle = (begin + end) // 2
                    stack += [(2 * node, begin, middle), (2 * node + 1, middle, end)]

    def _set(self, node: int, min_arrival: float, max_arrival: float) -> None:
        self.first[node], self.last[node] = min_arrival, max_arrival
        while node := node // 2:
            self.first[node] = min(self.first[2 * node], self.first[2 * node + 1])
            self.last[node] = max(self.last[2 * node], self.last[2 * node + 1])
