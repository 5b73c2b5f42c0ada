"""In-memory similarity search over the few hundred sets assigned to one task."""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa

from tapeline.llm.divide_skip import divide_skip


class OverlapSearch:
    """Compares each set against the smaller ones, using an incrementally built inverted index.

    ``sets`` has ``doc_id, label, size, shared``. Sets with the same label are not compared.
    """

    def __init__(self, sets: pa.Table, similarity: Fraction):
        sets = sets.sort_by([("size", "ascending"), ("doc_id", "ascending")])
        self.doc_ids: list[int] = sets["doc_id"].to_pylist()
        self.sizes: list[int] = sets["size"].to_pylist()
        self.labels: list[int] = sets["label"].to_pylist()
        self._shared = sets["shared"]
        self._similarity = similarity
        # Maps each label to a bitmask of the sets that have it.
        self._members: dict[int, int] = defaultdict(int)
        for index, label in enumerate(self.labels):
            self._members[label] |= 1 << index

    def links(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(index, earlier index, overlap)`` per match. Labels may merge mid-iteration."""
        postings: dict[int, list[int]] = defaultdict(list)
        num, denom = self._similarity.as_integer_ratio()
        min_index = 0
        for index, (size, shared) in enumerate(zip(self.sizes, self._shared)):
            while self.sizes[min_index] * denom < size * num:
                min_index += 1

            def next_candidate(start: int) -> int | None:
                start = max(start, min_index)
                mask = (
                    ~self._members[self.labels[index]] & ((1 << index) - 1)
                ) >> start
                return start + (mask & -mask).bit_length() - 1 if mask else None

            posting_lists = [
                postings[shingle] for shingle in shared.values.to_numpy().tolist()
            ]
            if next_candidate(0) is not None:
                min_overlap = math.ceil(
                    Fraction((size + self.sizes[min_index]) * num, denom + num)
                )
                for other, overlap in divide_skip(
                    [*filter(None, posting_lists)], min_overlap, next_candidate
                ):
                    if overlap * denom >= (size + self.sizes[other] - overlap) * num:
                        yield index, other, overlap
            for posting_list in posting_lists:
                posting_list.append(index)

    def unite(self, index: int, other: int) -> None:
        """Merge the label groups of two sets, keeping the smaller label."""
        new_label, old_label = sorted((self.labels[index], self.labels[other]))
        self._members[new_label] |= self._members.pop(old_label)
        self.labels = [
            new_label if label == old_label else label for label in self.labels
        ]
