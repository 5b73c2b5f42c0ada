"""T-occurrence search: find the ids that appear in at least T sorted posting lists.

Implements DivideSkip and MergeSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms
for Approximate String Searches" (2008). Both take a ``next_candidate`` callback that returns the
smallest candidate id at or after a given id, or None. Non-candidates are skipped just like ids that
cannot reach the threshold, and the caller may prune more candidates after each result.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

NextCandidateFn = Callable[[int], int | None]

# Cost of a binary search probe relative to a heap operation, taken from the paper.
_PROBE_COST = 0.0085


def divide_skip(
    lists: list[list[int]], threshold: int, next_candidate: NextCandidateFn
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, occurrences)``, in id order, for candidates in at least ``threshold`` lists.

    All lists must be non-empty. Only the short lists are merged. The long lists are probed by
    binary search, and only for ids with enough short-list matches to still reach the threshold.
    """
    if len(lists) < threshold:
        return
    lists = sorted(lists, key=len, reverse=True)
    long_count = min(
        int(threshold / (_PROBE_COST * math.log2(len(lists[0])) + 1)), threshold - 1
    )
    long_lists = lists[:long_count]
    short_lists = lists[long_count:]

    for candidate, occurrences in merge_skip(
        short_lists, threshold - long_count, next_candidate
    ):
        upper_bound = occurrences + long_count
        for ids in long_lists:
            if candidate > ids[-1] or ids[bisect_left(ids, candidate)] != candidate:
                upper_bound -= 1
                if upper_bound < threshold:
                    break
        else:
            yield candidate, upper_bound


def merge_skip(
    lists: list[list[int]], threshold: int, next_candidate: NextCandidateFn
) -> Iterator[tuple[int, int]]:
    """Yield the same results as ``divide_skip`` using a min-heap of list heads.

    Ids that can no longer reach the threshold are skipped.
    """
    heap = [(ids[0], list_index) for list_index, ids in enumerate(lists)]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        min_id = heap[0][0]
        popped = [heapq.heappop(heap)[1] for _ in range(threshold - 1)]
        target = heap[0][0]
        if target == min_id == next_candidate(min_id):
            while heap and heap[0][0] == min_id:
                popped.append(heapq.heappop(heap)[1])
            yield min_id, len(popped)
            target += 1
        target = next_candidate(target)
        if target is None:
            return
        while heap and heap[0][0] < target:
            popped.append(heapq.heappop(heap)[1])
        for list_index in popped:
            ids = lists[list_index]
            if target <= ids[-1]:
                heapq.heappush(heap, (ids[bisect_left(ids, target)], list_index))
