"""Operators of a grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A packing is an array that maps each item to a bin; bins are numbered consecutively from 0. Each
gene is a whole bin, so that offspring can inherit well-filled bins intact.
"""

from bisect import bisect_left, insort

import numpy as np

UNPLACED = -1

# Maximum number of donor bins injected, and of least-filled receiver bins emptied, per crossover.
INJECTED_BINS = 8
EMPTIED_BINS = 3


def best_fit(
    sizes: np.ndarray, capacity: int, bins: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Complete a packing by assigning each item in `order` to the fullest bin it fits in."""
    is_placed = bins != UNPLACED
    loads = np.bincount(bins[is_placed], sizes[is_placed]).astype(np.int64)
    bins = bins.copy()
    bins[is_placed] = (np.cumsum(loads > 0) - 1)[bins[is_placed]]
    loads = loads[loads > 0]

    # Encode each open bin as `free_space * scale + bin` so that the list sorts by free space.
    num_bins, scale = len(loads), len(sizes)
    open_bins = np.sort(
        ((capacity - loads) * scale + np.arange(num_bins))[loads < capacity]
    ).tolist()
    assignments = []
    for scaled_size in (sizes[order] * scale).tolist():
        idx = bisect_left(open_bins, scaled_size)
        if idx == len(open_bins):
            open_bins.append(capacity * scale + num_bins)
            num_bins += 1
        encoded_bin = open_bins.pop(idx) - scaled_size
        assignments.append(encoded_bin % scale)
        if encoded_bin >= scale:
            insort(open_bins, encoded_bin)
    bins[order] = assignments
    return bins


def cost(sizes: np.ndarray, capacity: int, bins: np.ndarray) -> float:
    """Return the bin count minus the mean squared fill, favouring full bins over half-full ones."""
    fill_ratios = np.bincount(bins, sizes) / capacity
    return len(fill_ratios) - float(np.mean(fill_ratios**2))


def initial_population(
    sizes: np.ndarray, capacity: int, population_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Build packings with best-fit decreasing, adding progressively more noise to the order."""
    empty_packing = np.full(len(sizes), UNPLACED, np.int32)
    noisy_sizes = (
        sizes * rng.lognormal(0, 0.05 * k, len(sizes)) for k in range(population_size)
    )
    orders = (np.argsort(-sort_keys, kind="stable") for sort_keys in noisy_sizes)
    return [best_fit(sizes, capacity, empty_packing, order) for order in orders]


def crossover(
    sizes: np.ndarray,
    capacity: int,
    receiver: np.ndarray,
    donor: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Create a child packing by injecting well-filled bins from the donor into the receiver.

    Receiver bins that contain an injected item are removed, along with a few of the least-filled
    bins as a mutation. Displaced items first replace smaller items where that improves a bin's
    fill, and the remaining items are reinserted using best fit.
    """
    loads = np.bincount(donor, sizes)
    well_filled = np.flatnonzero(loads >= loads.mean())
    is_selected = np.zeros(len(loads), bool)
    is_selected[rng.choice(well_filled, rng.integers(INJECTED_BINS) + 1)] = True
    is_injected = is_selected[donor]

    loads = np.bincount(receiver, sizes)
    is_removed = np.zeros(len(loads), bool)
    is_removed[receiver[is_injected]] = True
    is_removed[np.argsort(loads)[: rng.integers(EMPTIED_BINS + 1)]] = True

    child = np.where(is_removed[receiver], UNPLACED, receiver)
    child[is_injected] = len(loads) + donor[is_injected]
    _swap_unplaced_items(sizes, capacity, child)
    displaced = np.flatnonzero(child == UNPLACED)
    noisy_sizes = sizes[displaced] * rng.lognormal(0, 0.1, len(displaced))
    return best_fit(sizes, capacity, child, displaced[np.argsort(-noisy_sizes)])


def _swap_unplaced_items(sizes: np.ndarray, capacity: int, bins: np.ndarray) -> None:
    """Swap each unplaced item with the smaller placed item that leaves the least slack."""
    is_placed = bins != UNPLACED
    # Append a sentinel so that unplaced items (index -1) map to zero free space.
    free_space = np.append(
        capacity - np.bincount(bins[is_placed], sizes[is_placed]).astype(np.int64), 0
    )
    candidates = np.flatnonzero(free_space[bins])
    for item in np.flatnonzero(~is_placed):
        gain = sizes[item] - sizes[candidates]
        slack = free_space[bins[candidates]] - gain
        if (feasible := np.flatnonzero((gain > 0) & (slack >= 0))).size:
            best_idx = feasible[np.argmin(slack[feasible])]
            evicted, candidates[best_idx] = candidates[best_idx], item
            bins[item], bins[evicted] = bins[evicted], UNPLACED
            free_space[bins[item]] = slack[best_idx]


def evolve(
    sizes: np.ndarray,
    capacity: int,
    population: list[np.ndarray],
    num_offspring: int,
    rng: np.random.Generator,
) -> list[tuple[float, np.ndarray]]:
    """Replace the worst packings with offspring and return (cost, packing) pairs, best first.

    The best packing is always retained. Stops early once the bin count reaches its lower bound.
    """
    lower_bound = max(
        -(-sizes.sum() // capacity), np.count_nonzero(2 * sizes > capacity)
    )
    population = list(population)
    costs = [cost(sizes, capacity, bins) for bins in population]
    for _ in range(num_offspring):
        if min(costs) < lower_bound:
            break
        *tournament, donor = rng.integers(len(population), size=3)
        receiver = min(tournament, key=costs.__getitem__)
        child = crossover(sizes, capacity, population[receiver], population[donor], rng)
        child_cost = cost(sizes, capacity, child)
        worst_idx = np.argmax(costs)
        if child_cost < costs[worst_idx] and child_cost not in costs:
            population[worst_idx], costs[worst_idx] = child, child_cost
    return sorted(zip(costs, population), key=lambda pair: pair[0])
