"""Pack items of integer lengths into as few bins as possible with a grouping genetic algorithm."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np


class Packing:
    """Bins of items. ``room`` keeps the bins by free space, so the best fit is found without a search."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: dict[int, list[int]] = {}
        self.free: dict[int, int] = {}
        self.room: list[set[int] | dict[int, None]] = [{} for _ in range(capacity + 1)]
        self.open = 0  # bit f is set if a bin has f free
        self.count = 0

    def add_bin(self, items: list[int]) -> None:
        number, self.count = self.count, self.count + 1
        self.bins[number] = items
        self._place(number, self.capacity - sum(self.lengths[i] for i in items))

    def remove_bin(self, number: int) -> list[int]:
        self._unplace(number)
        return self.bins.pop(number)

    def best_fit(self, items: list[int]) -> None:
        """Put each item, longest first, into the fullest bin that still has room for it."""
        for item in sorted(items, key=self.lengths.__getitem__, reverse=True):
            length = self.lengths[item]
            fits = self.open >> length
            if not fits:
                self.add_bin([item])
                continue
            free = length + (fits & -fits).bit_length() - 1
            number = next(iter(self.room[free]))
            self._unplace(number)
            self.bins[number].append(item)
            self._place(number, free - length)

    def swap_in(self, items: list[int], rng: np.random.Generator) -> list[int]:
        """Give each open bin, in random order, the longest of ``items`` that fits in place of one of its own.

        Returns what is left, with the shorter items that came out; those are easier to place.
        """
        loose = sorted((self.lengths[i], i) for i in items)
        numbers = [number for number, free in self.free.items() if free]
        for number in rng.permutation(numbers).tolist() if loose else ():
            own, free = self.bins[number], self.free[number]
            gains = []
            for place, item in enumerate(own):
                at = bisect_left(loose, (self.lengths[item] + free + 1, -1)) - 1
                gains.append((loose[at][0] - self.lengths[item] if at >= 0 else 0, place, at))
            gain, place, at = max(gains)
            if gain > 0:
                old, own[place] = own[place], loose.pop(at)[1]
                insort(loose, (self.lengths[old], old))
                self._unplace(number)
                self._place(number, free - gain)
        return [item for _, item in loose]

    def _place(self, number: int, free: int) -> None:
        self.free[number] = free
        self.room[free][number] = None
        self.open |= 1 << free

    def _unplace(self, number: int) -> None:
        free = self.free.pop(number)
        del self.room[free][number]
        if not self.room[free]:
            self.open &= ~(1 << free)

    def fitness(self) -> tuple[int, int]:
        """Fewer bins are better; among equals, free space that is gathered in few bins."""
        return -len(self.bins), sum(f * f for f in self.free.values())

    def assignment(self) -> np.ndarray:
        """Bin of each item, with bins numbered from 0."""
        out = np.empty(len(self.lengths), np.int64)
        for number, items in enumerate(self.bins.values()):
            out[items] = number
        return out


def from_assignment(lengths: list[int], capacity: int, bins: np.ndarray) -> Packing:
    packing = Packing(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    for items in np.split(order, np.flatnonzero(np.diff(bins[order])) + 1):
        packing.add_bin(items.tolist())
    return packing


def crossover(giver: Packing, taker: Packing, rng: np.random.Generator, share: float = 0.3) -> Packing:
    """A child of ``taker`` with whole bins of ``giver``, mostly full ones, injected.

    Bins of ``taker`` that hold any injected item are taken apart, and so are a few of the emptiest and of
    any others. What they held besides is swapped for shorter items where that fills a bin better, and
    put back by best fit.
    """
    numbers = list(giver.bins)
    free = np.array([giver.free[b] for b in numbers], float)
    chance = share * np.exp(-free / (1 + free.mean()))
    injected = [giver.bins[numbers[i]] for i in np.flatnonzero(rng.random(len(numbers)) < chance)]
    inside = {item for items in injected for item in items}
    worst = sorted(taker.free, key=taker.free.__getitem__, reverse=True)[: max(2, len(taker.free) // 50)]
    any_ = np.array(list(taker.bins))[rng.random(len(taker.bins)) < 0.05].tolist()
    child, displaced, loose = Packing(taker.lengths, taker.capacity), [], {*worst, *any_}
    for items in injected:
        child.add_bin(list(items))
    for number, items in taker.bins.items():
        if number in loose or not inside.isdisjoint(items):
            displaced += [item for item in items if item not in inside]
        else:
            child.add_bin(list(items))
    child.best_fit(child.swap_in(displaced, rng))
    return child


def evolve(lengths: np.ndarray, capacity: int, seeds: list[np.ndarray], generations: int, seed: int) -> np.ndarray:
    """The best assignment after some generations of a population that starts from ``seeds``.

    Best fit by decreasing length, of all items and after random bins, fills the population up. The
    population stays small, as every member is a packing of all items. It stops early at the bound
    that total length sets.
    """
    rng, items = np.random.default_rng(seed), lengths.tolist()
    least = -(-int(lengths.sum()) // capacity)
    population = [from_assignment(items, capacity, bins) for bins in seeds]
    while len(population) < 3:
        packing, order = Packing(items, capacity), rng.permutation(len(items)).tolist()
        head = len(order) // 10 * len(population)
        packing.best_fit(order[:head])
        packing.best_fit(order[head:])
        population.append(packing)
    population.sort(key=Packing.fitness, reverse=True)
    for _ in range(generations):
        if len(population[0].bins) <= least:
            break
        giver, taker = rng.permutation(len(population))[:2]
        population.append(crossover(population[giver], population[taker], rng))
        population.sort(key=Packing.fitness, reverse=True)
        population.pop()
    return population[0].assignment()
