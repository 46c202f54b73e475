"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing assigns a bin index to each item. Genes represent bins rather than items, so offspring inherit
whole, well-filled bins.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

# Maximum number of bins injected per crossover and removed per mutation.
INJECTED_BINS = 12
DISSOLVED_BINS = 6


class Island:
    """Evolves packings of items with the given ``sizes`` into bins of a fixed ``capacity``."""

    def __init__(
        self, sizes: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self._random = rng

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._sizes).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key favouring fewer bins, then uneven loads, as a nearly empty bin is easier to eliminate."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def founder(self, noise: float) -> np.ndarray:
        """Build an initial best-fit decreasing packing, perturbing the sort keys by up to the fraction ``noise``."""
        noisy_sizes = self._sizes * (1 + noise * self._random.random(len(self._sizes)))
        return self._best_fit(
            np.full(len(self._sizes), -1), np.argsort(-noisy_sizes, kind="stable")
        )

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove the recipient bins they overlap, and reinsert the displaced items.

        Donor bins are weighted by their largest load gain over a recipient bin that shares an item with them.
        """
        donor_loads = self.loads(donor)
        gains = np.zeros(len(donor_loads), np.int64)
        np.maximum.at(
            gains, donor, donor_loads[donor] - self.loads(recipient)[recipient]
        )
        scores = (
            (donor_loads >= np.median(donor_loads))
            * (gains + 1)
            * self._random.random(len(gains))
        )
        injected = np.isin(donor, self._most(scores, INJECTED_BINS))
        displaced = np.isin(recipient, recipient[injected]) & ~injected
        return self._refit(
            np.where(injected, donor + len(recipient), recipient), displaced
        )

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, favouring those with more free space, and reinsert their items."""
        free_space = self._capacity - self.loads(packing)
        removed_bins = self._most(
            (free_space + 1) * self._random.random(len(free_space)) ** 2, DISSOLVED_BINS
        )
        return self._refit(packing, np.isin(packing, removed_bins))

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Run ``num_offspring`` rounds of crossover and mutation. Return the top ``population_size``, best first."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_offspring):
            parents = [by_cost[cost] for cost in sorted(by_cost)]
            recipient = self._random.integers(len(parents), size=2).min()
            donor = self._random.integers(len(parents))
            child = self.crossover(parents[recipient], parents[donor])
            by_cost |= {
                self.cost(packing): packing for packing in (child, self.mutate(child))
            }
            by_cost = {
                cost: by_cost[cost] for cost in sorted(by_cost)[:population_size]
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def _most(self, scores: np.ndarray, limit: int) -> np.ndarray:
        top_bins = np.argsort(-scores)[: self._random.integers(2, limit + 1)]
        return top_bins[scores[top_bins] > 0]

    def _refit(self, packing: np.ndarray, displaced: np.ndarray) -> np.ndarray:
        in_use = np.bincount(packing[~displaced], minlength=packing.max() + 1) > 0
        partial_packing = np.where(displaced, -1, np.cumsum(in_use)[packing] - 1)
        self._trade_up(partial_packing)
        return self._best_fit(partial_packing, self._unplaced(partial_packing))

    def _unplaced(self, packing: np.ndarray) -> np.ndarray:
        """Return the indices of unassigned items (bin -1), largest item first."""
        items = np.flatnonzero(packing < 0)
        return items[np.argsort(-self._sizes[items], kind="stable")]

    def _room(self, packing: np.ndarray) -> np.ndarray:
        return self._capacity - self.loads(packing + 1)[1:]

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap each unassigned item with the smaller assigned item that gives the tightest fit, if any.

        Bin loads only increase, and the items left unassigned get smaller and therefore easier to place.
        """
        free_space = self._room(packing)
        assigned = np.flatnonzero(packing >= 0)
        movable = assigned[free_space[packing[assigned]] > 0]
        bins = packing[movable]
        sizes = self._sizes[movable]
        for item in self._unplaced(packing):
            size = self._sizes[item]
            residual = free_space[bins] + sizes - size
            candidates = np.flatnonzero((sizes < size) & (residual >= 0))
            if len(candidates):
                best_idx = candidates[residual[candidates].argmin()]
                packing[item], packing[movable[best_idx]] = bins[best_idx], -1
                movable[best_idx], sizes[best_idx], free_space[bins[best_idx]] = (
                    item,
                    size,
                    residual[best_idx],
                )

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of the unassigned ``items`` (bin -1) to the fullest bin it fits in, or open a new bin."""
        free_space = self._room(packing)
        base = len(packing)
        # Encode each open bin as free_space * base + bin index, so the sorted list is ordered by free space.
        open_bins = np.sort(
            (free_space * base + np.arange(len(free_space)))[free_space > 0]
        ).tolist()
        assignments, num_bins = [], len(free_space)
        for size in self._sizes[items].tolist():
            idx = bisect_left(open_bins, size * base)
            if idx == len(open_bins):
                open_bins.append(self._capacity * base + num_bins)
                num_bins += 1
            updated_bin = open_bins.pop(idx) - size * base
            assignments.append(updated_bin % base)
            if updated_bin >= base:
                insort(open_bins, updated_bin)
        packing[items] = assignments
        return packing
