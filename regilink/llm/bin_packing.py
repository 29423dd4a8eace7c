"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) on a length histogram.

A plan maps each layout to a bin count. Its size and computation cost depend on the capacity and
the number of groups, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

GROUPS = 512

# Items shorter than this fraction of the capacity are small: they only fill the remaining space.
SMALL_ITEM_FRACTION = 1 / 16

# Stop once the solution is provably within this relative gap of the fractional optimum.
_TOLERANCE = 5e-4

# Cap the iterations, as convergence slows near the optimum. Intermediate solutions are feasible.
_MAX_PRICING_ROUNDS = 40
_STEPS_PER_PRICING = 50

BinLayout = tuple[int, ...]


def build_linear_groups(
    counts: Mapping[int, int], n_groups: int
) -> dict[int, Counter[int]]:
    """Split the items, longest first, into groups of equal cardinality.

    Returns counts of the actual lengths, keyed by rounded length (the maximum in the group).
    """
    group_size = -(-sum(counts.values()) // n_groups)
    groups: dict[int, Counter[int]] = defaultdict(Counter)
    free_slots = rounded_length = 0
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            if not free_slots:
                free_slots, rounded_length = group_size, length
            n_assigned = min(remaining, free_slots)
            groups[rounded_length][length] += n_assigned
            remaining = remaining - n_assigned
            free_slots = free_slots - n_assigned
    return dict(groups)


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each size, find the highest-value configuration containing it (unbounded knapsack)."""
    # Negative capacities wrap around to the second half of ``best_value``, which is -inf.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    best_item = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        candidate_values = best_value[capacities[:, None] - sizes] + prices
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(unfinished := np.flatnonzero(best_item[capacities] >= 0)):
        added = best_item[capacities[unfinished]]
        configurations[unfinished, added] += 1
        capacities[unfinished] -= sizes[added]
    return configurations


class _LinearProgramme:
    """LP relaxation that minimises the bins needed to meet demand, allowing fractional counts."""

    def __init__(self, demand: np.ndarray) -> None:
        self.basis = np.eye(len(demand))
        self._inverse = np.eye(len(demand))
        self.uses = demand.astype(float)

    def prices(self) -> np.ndarray:
        """Return the dual prices: the marginal cost, in bins, of one more item of each size."""
        return self._inverse.sum(axis=1)

    def improve(self, candidates: np.ndarray, steps: int) -> None:
        """Pivot in candidates with negative reduced cost, using the revised simplex method."""
        values = candidates @ self.prices()
        inverse = self._inverse
        for _ in range(steps):
            if values.max() <= 1 + 1e-6:
                return
            entering = candidates[values.argmax()]
            direction = entering[entering > 0] @ inverse[entering > 0]
            limiting = np.flatnonzero(direction > 1e-6)
            leaving = limiting[
                ((self.uses[limiting] + 1e-9) / direction[limiting]).argmin()
            ]
            step_size = self.uses[leaving] / direction[leaving]
            column = inverse[:, leaving] / direction[leaving]
            values += (1 - direction.sum()) * (candidates @ column)
            nonzero_rows = np.flatnonzero(np.abs(column) > 1e-13)
            inverse[nonzero_rows] -= np.outer(column[nonzero_rows], direction)
            self.uses = np.maximum(self.uses - step_size * direction, 0)
            self.basis[leaving], inverse[:, leaving], self.uses[leaving] = (
                entering,
                column,
                step_size,
            )


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the bin count, returning configurations (one per row) and their fractional counts.

    The linear programme is solved by column generation (Gilmore and Gomory, 1961). It is
    warm-started with the columns of a greedy packing, which saves most of the iterations.
    """
    lp = _LinearProgramme(demand)
    greedy_plan = pack_best_fit(
        Counter(), dict(zip(sizes.tolist(), demand.tolist())), capacity
    )
    columns = [np.equal.outer(sizes, layout).sum(axis=1) for layout in greedy_plan]
    lp.improve(np.array(columns, float), steps=10 * len(sizes))
    lower_bound = sizes @ demand / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        candidates = _solve_knapsack(sizes, lp.prices(), capacity)
        lower_bound = max(lower_bound, lp.uses.sum() / (candidates @ lp.prices()).max())
        if lp.uses.sum() <= lower_bound * (1 + _TOLERANCE) + 0.5:
            break
        lp.improve(candidates, _STEPS_PER_PRICING)
    return lp.basis.astype(int), lp.uses


def _fill_slots(
    slots: list[int], n_bins: int, items: Counter[int], capacity: int
) -> Iterator[tuple[BinLayout, int]]:
    """Fill the rounded slots of ``n_bins`` bins with actual items, removing them from ``items``.

    Each slot gets the longest item that fits. The last slot also gets all the space the others
    leave unused, which recovers the capacity lost to rounding. This is safe because the displaced
    shorter item fits any slot the longer one would have used.
    """
    lengths = sorted(+items)
    while n_bins:
        layout: list[int] = []
        for slot_number, size in enumerate(slots, 1):
            slot_capacity = size if slot_number < len(slots) else capacity - sum(layout)
            if n_fitting := bisect_right(lengths, slot_capacity):
                layout.append(lengths[n_fitting - 1])
                items[layout[-1]] -= 1
                if not items[layout[-1]]:
                    del lengths[n_fitting - 1]
        if not layout:
            return
        n_repeats = min(
            n_bins - 1, *(items[n] // per_bin for n, per_bin in Counter(layout).items())
        )
        for length in layout:
            items[length] -= n_repeats
            if n_repeats and not items[length]:
                lengths.remove(length)
        yield tuple(layout), n_repeats + 1
        n_bins -= n_repeats + 1


def pack_best_fit(
    plan: Counter[BinLayout], counts: Mapping[int, int], capacity: int
) -> Counter[BinLayout]:
    """Return ``plan`` with items added by best-fit decreasing, opening new bins as needed."""
    bins_by_free_space: dict[int, list[tuple[BinLayout, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(layout: BinLayout, n_bins: int) -> None:
        if n_bins:
            insort(free_spaces, capacity - sum(layout))
            bins_by_free_space[capacity - sum(layout)].append((layout, n_bins))

    for layout, n_bins in [*plan.items(), ((), sum(counts.values()))]:
        add_bins(layout, n_bins)
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            layout, n_bins = bins_by_free_space[free_space].pop()
            per_bin = min(free_space // length, remaining)
            n_filled = min(n_bins, remaining // per_bin)
            add_bins(layout + (length,) * per_bin, n_filled)
            add_bins(layout, n_bins - n_filled)
            remaining -= n_filled * per_bin

    result: Counter[BinLayout] = Counter()
    for layout, n_bins in (
        entry
        for entries in bins_by_free_space.values()
        for entry in entries
        if entry[0]
    ):
        result[tuple(sorted(layout, reverse=True))] += n_bins
    return result


def plan_bins(
    counts: Mapping[int, int], capacity: int, n_groups: int = GROUPS
) -> Counter[BinLayout]:
    """Return the bin count per layout, given the item count per length from 1 to ``capacity``.

    Large items are rounded up within groups, the few resulting sizes are packed optimally, and
    the actual items then replace the rounded ones. Small items, and any large ones left over from
    rounding down the fractional solution, are added by best-fit decreasing.
    """
    large_items = Counter(
        {n: counts[n] for n in counts if SMALL_ITEM_FRACTION * capacity <= n < capacity}
    )
    other_items = Counter(counts) - large_items
    groups = build_linear_groups(large_items, n_groups)
    plan: Counter[BinLayout] = Counter()
    if groups:
        sizes = np.array(list(groups))
        demand = np.array([group.total() for group in groups.values()])
        for configuration, fractional_bins in zip(
            *solve_configuration_lp(sizes, demand, capacity)
        ):
            slots = np.repeat(sizes, configuration).tolist()
            for layout, n_bins in _fill_slots(
                slots, int(fractional_bins + 1e-6), large_items, capacity
            ):
                plan[layout] += n_bins
    return pack_best_fit(plan, large_items + other_items, capacity)
