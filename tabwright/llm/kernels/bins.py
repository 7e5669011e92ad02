"""Bin packing on a histogram of item sizes. Identical bins are grouped, so the cost is independent of the item count.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinGroup(NamedTuple):
    """A group of ``count`` identical bins, each with the ordered ``contents`` ``((size, num_items), ...)``."""

    count: int
    contents: tuple[tuple[int, int], ...]


class _UnpackedItems:
    """A sorted multiset of the sizes of items not yet assigned to a bin."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.sizes = sorted(self.counts)

    def change(self, size: int, delta: int) -> None:
        if size not in self.counts:
            insort(self.sizes, size)
        self.counts[size] += delta
        if not self.counts[size]:
            del self.counts[size], self.sizes[bisect_left(self.sizes, size)]

    def largest(self, max_size: int, besides: int = 0) -> int:
        """Return the largest size up to ``max_size``, excluding one item of size ``besides``, or 0 if none exists."""
        index = bisect_right(self.sizes, max_size)
        if index and self.sizes[index - 1] == besides and self.counts[besides] == 1:
            index -= 1
        return self.sizes[index - 1] if index else 0

    def can_fit(self, num_items: int, free_space: int, larger_than: int = 0) -> bool:
        """Return whether some ``num_items`` items with sizes above ``larger_than`` fit in ``free_space`` together."""
        start = bisect_right(self.sizes, larger_than)
        smallest = [
            size
            for size in self.sizes[start : start + num_items]
            for _ in range(min(num_items, self.counts[size]))
        ]
        return len(smallest) >= num_items and sum(smallest[:num_items]) <= free_space


def fix_dominant_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return bins of up to three items that belong to an optimal packing, and a histogram of the remaining items."""
    unpacked = _UnpackedItems(histogram)
    fixed_bins = []
    changed = True
    while changed:
        changed = False
        for size in unpacked.sizes[::-1]:
            while size in unpacked.counts:
                unpacked.change(size, -1)
                fill_sizes = _find_dominant_fill(unpacked, capacity - size)
                unpacked.change(size, 1)
                if fill_sizes is None:
                    break
                # Removing items only eliminates alternatives, so the set stays dominant while it can still be formed.
                required = Counter((size, *fill_sizes))
                num_bins = min(
                    unpacked.counts[item_size] // num_items
                    for item_size, num_items in required.items()
                )
                for item_size, num_items in required.items():
                    unpacked.change(item_size, -num_bins * num_items)
                fixed_bins.append(
                    BinGroup(num_bins, tuple(sorted(required.items(), reverse=True)))
                )
                changed = True
    return fixed_bins, dict(unpacked.counts)


def _find_dominant_fill(
    unpacked: _UnpackedItems, free_space: int
) -> tuple[int, ...] | None:
    """Return item sizes that dominate every other way to fill ``free_space``, or None if dominance is not proven."""
    first = unpacked.largest(free_space)
    if not first:
        return ()
    if first == free_space or not unpacked.can_fit(2, free_space):
        return (first,)
    if unpacked.can_fit(3, free_space):
        return None
    second = unpacked.largest(free_space - first, besides=first)
    if second:
        return (
            None
            if unpacked.can_fit(2, free_space, larger_than=second)
            else (first, second)
        )
    small_sizes = unpacked.sizes[: bisect_right(unpacked.sizes, free_space // 2)]
    has_better_pair = any(
        size + unpacked.largest(free_space - size, besides=size) > first
        for size in small_sizes
    )
    return None if has_better_pair else (first,)


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    groups_by_free_space: dict[int, list[BinGroup]] = {}
    free_spaces: list[int] = []

    def add_bin_group(
        free_space: int, count: int, contents: tuple[tuple[int, int], ...]
    ) -> None:
        if count:
            if free_space not in groups_by_free_space:
                insort(free_spaces, free_space)
            groups_by_free_space.setdefault(free_space, []).append(
                BinGroup(count, contents)
            )

    add_bin_group(capacity, sum(histogram.values()), ())
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(free_spaces, size)
            free_space = free_spaces[index]
            group = groups_by_free_space[free_space].pop()
            if not groups_by_free_space[free_space]:
                del groups_by_free_space[free_space], free_spaces[index]
            # The selected bin remains the best fit until it has no room for another item of this size.
            items_per_bin = min(free_space // size, remaining)
            bins_used = min(group.count, remaining // items_per_bin)
            add_bin_group(free_space, group.count - bins_used, group.contents)
            add_bin_group(
                free_space - items_per_bin * size,
                bins_used,
                (*group.contents, (size, items_per_bin)),
            )
            remaining -= bins_used * items_per_bin
    return [
        group
        for free_space in free_spaces
        for group in groups_by_free_space[free_space]
        if group.contents
    ]
