"""Bin packing on a histogram of lengths, using the Gilmore-Gomory configuration LP.

A configuration is a multiset of lengths that fits in one sequence. The linear program (LP)
minimizes the number of sequences needed to hold all pieces, allowing fractional configurations. Its
size depends only on the capacity, so its cost is independent of the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np

_MAX_PLANNED_PER_SEQUENCE = 64
_UPDATES_PER_PRICING = 12

# How strongly unmet demand adjusts a length's price (per update) and its weight (cumulatively).
_PRICE_STEP_SIZE = 0.2
_WEIGHT_STEP_SIZE = 0.002
_MAX_GROWTH = 2.0

# A configuration's initial amount and pruning threshold, relative to its scarcest length's limit.
_ENTRY_SHARE = 1e-2
_EXIT_SHARE = 1e-3

# To consolidate free space, repack this many sequences per excess sequence, up to a maximum share.
_REPACKED_PER_EXCESS_SEQUENCE = 100
_MAX_REPACKED_SHARE = 0.1

# Each swap can add a configuration, so these limits keep plan size independent of input size.
_REPACK_ROUNDS = 4
_MAX_SWAPS = 30_000

Configuration = tuple[int, ...]
Plan = list[tuple[Configuration, int]]


@dataclass(frozen=True)
class Relaxation:
    """Fractional configuration `amounts` that cover the demand, with a lower bound on bin count."""

    amounts: dict[Configuration, float]
    lower_bound: float


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, classes: int = 1024
) -> Plan:
    """Return (configuration, sequence count) pairs that pack each piece in `histogram` once.

    Lengths are rounded up to at most `classes` size classes for the LP. Its solution is rounded to
    whole sequences, and leftover pieces are placed by best fit. Pieces shorter than 1/64 of the
    capacity also use best fit, because rounding them up would waste too much space
    (de la Vega and Lueker, 1981). Finally, pieces are swapped between sequences to fill the gaps.
    """
    class_width = -(-capacity // classes)
    scaled_capacity = capacity // class_width
    inventory = [[] for _ in range(scaled_capacity + 1)]
    for length, count in sorted(histogram.items()):
        inventory[min(-(-length // class_width), scaled_capacity)].append(
            [length, count]
        )
    demand = np.array([sum(count for _, count in entries) for entries in inventory])
    demand[: scaled_capacity // _MAX_PLANNED_PER_SEQUENCE] = 0

    plan, carry = Counter(), 0.0
    amounts = solve_relaxation(demand).amounts if demand.any() else {}
    for config in sorted(amounts, key=amounts.get, reverse=True):
        carry += amounts[config]
        plan.update(dict(_allocate_lengths(inventory, config, round(carry))))
        carry -= round(carry)
    best_plan = _pack_leftovers(plan, dict(chain.from_iterable(inventory)), capacity)
    for _ in range(_REPACK_ROUNDS):
        best_plan = min(
            _repack_underfilled(best_plan, capacity), best_plan, key=_count_sequences
        )
    return best_plan


def solve_relaxation(
    demand: np.ndarray, max_pricings: int = 150, gap: float = 2e-3
) -> Relaxation:
    """Solve the LP relaxation for `demand[size]` pieces per size and capacity `len(demand) - 1`.

    The primal and dual both use multiplicative weight updates: a size with unmet demand gains
    weight, and a configuration's amount grows if its total price exceeds its cost of one bin. A
    periodic knapsack pricing step generates new configurations and Farley's lower bound. The search
    stops when the solution is within the relative `gap` of that bound.
    """
    capacity = len(demand) - 1
    weights = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0.0)
    lower_bound = float((weights * demand).sum())
    amounts = {}
    for size in np.flatnonzero(demand).tolist():
        copies = min(capacity // size, int(demand[size]))
        amounts[(size,) * copies] = demand[size] / copies

    new_configs = []
    for _ in range(max_pricings):
        amounts, weights, prices, num_bins = _update_weights(
            amounts, new_configs, weights, demand
        )
        new_configs, best_value = _solve_pricing_problem(prices, demand)
        lower_bound = max(lower_bound, float((prices * demand).sum()) / best_value)
        if num_bins <= lower_bound * (1 + gap):
            break
    return Relaxation(amounts, lower_bound)


def _update_weights(
    amounts: dict[Configuration, float],
    new_configs: list[Configuration],
    weights: np.ndarray,
    demand: np.ndarray,
) -> tuple[dict[Configuration, float], np.ndarray, np.ndarray, float]:
    """Return updated amounts, weights and prices, and the bin count needed to cover all demand."""
    configs = [*amounts, *(config for config in new_configs if config not in amounts)]
    piece_counts = np.array([len(config) for config in configs])
    sizes = np.fromiter(chain.from_iterable(configs), np.int64)
    offsets = np.cumsum(piece_counts) - piece_counts
    occurrences = np.bincount(sizes, minlength=len(demand))
    amount_limits = np.minimum.reduceat(demand[sizes] / occurrences[sizes], offsets)
    new_amounts = np.append(
        list(amounts.values()), _ENTRY_SHARE * amount_limits[len(amounts) :]
    )

    def compute_demand_ratio() -> np.ndarray:
        slots = np.bincount(sizes, np.repeat(new_amounts, piece_counts), len(demand))
        return np.divide(demand, slots, out=np.ones(len(demand)), where=slots > 0)

    for _ in range(_UPDATES_PER_PRICING):
        demand_ratio = compute_demand_ratio()
        weights = weights * demand_ratio**_WEIGHT_STEP_SIZE
        prices = weights * demand_ratio**_PRICE_STEP_SIZE
        growth = np.add.reduceat(prices[sizes], offsets) ** (1 / _PRICE_STEP_SIZE)
        new_amounts *= growth.clip(1 / _MAX_GROWTH, _MAX_GROWTH)

    unmet_demand = demand * np.maximum(1 - 1 / compute_demand_ratio(), 0)
    pieces_per_bin = (len(demand) - 1) // np.arange(1, len(demand))
    num_bins = float(new_amounts.sum() + (unmet_demand[1:] / pieces_per_bin).sum())
    active = np.flatnonzero(new_amounts > _EXIT_SHARE * amount_limits)
    return (
        dict(zip((configs[i] for i in active), new_amounts[active].tolist())),
        weights,
        prices,
        num_bins,
    )


def _solve_pricing_problem(
    prices: np.ndarray, demand: np.ndarray
) -> tuple[list[Configuration], float]:
    """Return each size's best configuration if its value is at least 1, and the maximum value."""
    capacity = len(prices) - 1
    values = np.where(demand > 0, prices, -np.inf)
    best_values = np.zeros(capacity + 1)
    best_configs = [()] * (capacity + 1)
    for space in range(1, capacity + 1):
        candidates = values[1 : space + 1] + best_values[space - 1 :: -1]
        size = int(candidates.argmax()) + 1
        if candidates[size - 1] > 0:
            best_values[space], best_configs[space] = candidates[size - 1], (
                size,
                *best_configs[space - size],
            )
    eligible_sizes = np.flatnonzero(values + best_values[::-1] >= 1).tolist()
    configs = {
        tuple(sorted((size, *best_configs[capacity - size]), reverse=True))
        for size in eligible_sizes
    }
    return sorted(configs), float(best_values[capacity])


def _allocate_lengths(
    inventory: list[list[list[int]]], config: Configuration, num_sequences: int
) -> Iterator[tuple[Configuration, int]]:
    """Consume actual lengths from `inventory`, longest first, to fill up to `num_sequences`."""
    size_counts = Counter(config)
    supply = (
        sum(count for _, count in inventory[size]) // needed
        for size, needed in size_counts.items()
    )
    num_sequences = min(num_sequences, *supply) if num_sequences > 0 else 0
    while num_sequences:
        allocations = []
        for size, needed in size_counts.items():
            for entry in reversed(inventory[size]):
                if allocated := min(needed, entry[1]):
                    allocations.append((entry, allocated))
                    needed -= allocated
        num_identical = min(
            num_sequences, *(entry[1] // allocated for entry, allocated in allocations)
        )
        for entry, allocated in allocations:
            entry[1] -= allocated * num_identical
        num_sequences -= num_identical
        yield tuple(
            entry[0] for entry, allocated in allocations for _ in range(allocated)
        ), num_identical


def _pack_leftovers(
    plan: Mapping[Configuration, int], leftovers: Mapping[int, int], capacity: int
) -> Plan:
    """Pack `leftovers` using best-fit decreasing, processing identical sequences as one group."""
    groups = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in plan.items()
    )
    for length, num_pieces in sorted(leftovers.items(), reverse=True):
        while num_pieces:
            index = bisect_left(groups, (length,))
            free_space, lengths, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), num_pieces)
            )
            per_sequence = min(free_space // length, num_pieces)
            num_filled = min(count, num_pieces // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if lengths and num_filled < count:
                insort(groups, (free_space, lengths, count - num_filled))
            num_pieces -= num_filled * per_sequence
    merged = Counter()
    for _, lengths, count in groups:
        merged[tuple(sorted(lengths, reverse=True))] += count
    return sorted(merged.items(), reverse=True)


def _repack_underfilled(plan: Plan, capacity: int) -> Plan:
    """Unpack the least full sequences, swap their pieces into the others, and repack the rest."""
    num_excess = (
        sum((capacity - sum(lengths)) * count for lengths, count in plan) // capacity
    )
    num_to_unpack = min(
        num_excess * _REPACKED_PER_EXCESS_SEQUENCE,
        int(_count_sequences(plan) * _MAX_REPACKED_SHARE),
    )
    pool, retained_plan = Counter(), []
    for lengths, count in sorted(plan, key=lambda entry: sum(entry[0])):
        num_unpacked = min(count, num_to_unpack)
        num_to_unpack -= num_unpacked
        for length in lengths if num_unpacked else ():
            pool[length] += num_unpacked
        if num_unpacked < count:
            retained_plan.append((lengths, count - num_unpacked))
    swapped_plan = _swap_pieces(retained_plan, pool, capacity)
    return _pack_leftovers(
        swapped_plan + _extract_exact_fits(pool, capacity), pool, capacity
    )


def _swap_pieces(plan: Plan, pool: Counter, capacity: int) -> Counter:
    """Swap pieces in `plan` for the longest in `pool` that fit, visiting plan entries in order."""
    pending = plan[::-1]
    result = Counter()
    pool_lengths = [0, *sorted(pool)]
    swaps_left = _MAX_SWAPS
    while pending:
        lengths, count = pending.pop()
        free_space = capacity - sum(lengths)
        candidates = (
            pool_lengths[bisect_right(pool_lengths, length + free_space) - 1]
            for length in lengths
        )
        old_length, new_length = max(
            zip(lengths, candidates), key=lambda swap: swap[1] - swap[0]
        )
        if new_length <= old_length or not swaps_left:
            result[lengths] += count
            continue
        swaps_left = swaps_left - 1
        num_swapped = min(count, pool[new_length])
        if not pool[old_length]:
            insort(pool_lengths, old_length)
        pool.update({old_length: num_swapped, new_length: -num_swapped})
        if not pool[new_length]:
            pool_lengths.remove(new_length)
        if num_swapped < count:
            pending.append((lengths, count - num_swapped))
        index = lengths.index(old_length)
        pending.append(
            ((*lengths[:index], new_length, *lengths[index + 1 :]), num_swapped)
        )
    return result


def _extract_exact_fits(pool: Counter, capacity: int) -> Counter:
    """Use subset sum to extract exactly full sequences from `pool`, longest piece first."""
    exact_fits = Counter()
    lengths = sorted(+pool, reverse=True)
    for first in lengths:
        while pool[first] and len(exact_fits) < _MAX_SWAPS:
            free_space = capacity - first
            candidates = (
                length
                for length in lengths
                if length <= free_space and pool[length]
                for _ in range(
                    min(pool[length] - (length == first), free_space // length)
                )
            )
            if (subset := _find_subset_sum(free_space, candidates)) is None:
                break
            length_counts = Counter((first, *subset))
            exact_fits[first, *subset] += (
                count := min(pool[n] // needed for n, needed in length_counts.items())
            )
            pool.subtract(
                {length: needed * count for length, needed in length_counts.items()}
            )
    return exact_fits


def _find_subset_sum(target: int, lengths: Iterator[int]) -> list[int] | None:
    """Find a subset of the earliest `lengths` summing to `target`, tracking sums in a bitset."""
    history = []
    reachable = 1
    mask = (2 << target) - 1
    while not reachable >> target:
        if (length := next(lengths, None)) is None:
            return None
        history.append((length, reachable))
        reachable |= reachable << length & mask
    subset = []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> target & 1:
            subset.append(length)
            target -= length
    return subset


def _count_sequences(plan: Plan) -> int:
    return sum(count for _, count in plan)
