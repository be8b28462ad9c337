"""A generalised suffix automaton over sequences of integers, with the sequences each window occurs in."""

from __future__ import annotations

from array import array
from collections.abc import Hashable, Iterable

import numpy as np

WIDE = 12  # transitions of a state above which they are looked up in a table of their own


class WindowAutomaton:
    """All substrings of the items, to stream other sequences through.

    A window is any run of ``width`` symbols of an item, or a whole item that is shorter. States are numbers
    into flat arrays. Most have one transition; further ones are chained, and those of the few states
    with many stand in a dictionary. So a state takes some 30 bytes, also where the automaton is sent to.
    """

    def __init__(self, items: Iterable[tuple[Hashable, Iterable[int]]], width: int):
        self.width = width
        # By state: its first transition, the chain of the others, its suffix link and longest string.
        self.symbol, self.target, self.chain, self.link, self.length = (array("i") for _ in range(5))
        # By chained transition: symbol, target and the next one of the state.
        self.symbols, self.targets, self.after = (array("i") for _ in range(3))
        self.wide: dict[int, dict[int, int]] = {}
        self._new(0, -1)
        named = [(name, np.asarray(symbols)) for name, symbols in items]
        named = [(name, symbols) for name, symbols in named if len(symbols)]
        for _, symbols in named:
            last = 0
            for symbol in symbols.tolist():
                last = self._extend(last, symbol)
        self.shortest = min((min(width, len(symbols)) for _, symbols in named), default=0)
        self.names = [name for name, _ in named]
        self.holder = array("i", [-1]) * len(self.link)  # an item with a window in the state of that window
        self.holders: dict[int, set[int]] = {}  # all of them, where there are several
        self.whole: dict[int, list[tuple[int, int]]] = {}  # short items by the state they end in
        for number, (_, symbols) in enumerate(named):
            state = 0
            for at, symbol in enumerate(symbols.tolist(), 1):
                state = self._follow(state, symbol)
                if at >= width:
                    self._hold(self._holding(state, width), number)
            if len(symbols) < width:
                self.whole.setdefault(self._holding(state, len(symbols)), []).append((len(symbols), number))

    def _hold(self, state: int, number: int) -> None:
        first = self.holder[state]
        if first < 0:
            self.holder[state] = number
        elif first != number:
            self.holders.setdefault(state, {first}).add(number)

    def _holding(self, state: int, length: int) -> int:
        """The state of the suffix of that length."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _new(self, length: int, link: int) -> int:
        for values, value in ((self.symbol, -1), (self.target, -1), (self.chain, -1), (self.link, link), (self.length, length)):
            values.append(value)
        return len(self.link) - 1

    def _follow(self, state: int, symbol: int) -> int:
        """The state that ``symbol`` leads to, or -1."""
        if self.symbol[state] == symbol:
            return self.target[state]
        if state in self.wide:
            return self.wide[state].get(symbol, -1)
        at = self.chain[state]
        while at >= 0 and self.symbols[at] != symbol:
            at = self.after[at]
        return self.targets[at] if at >= 0 else -1

    def _others(self, state: int) -> list[tuple[int, int]]:
        """Transitions of a state besides the first."""
        if state in self.wide:
            return [*self.wide[state].items()]
        found, at = [], self.chain[state]
        while at >= 0:
            found.append((self.symbols[at], self.targets[at]))
            at = self.after[at]
        return found

    def _lead(self, state: int, symbol: int, target: int) -> None:
        """Set or change a transition."""
        if self.symbol[state] in (symbol, -1):
            self.symbol[state], self.target[state] = symbol, target
            return
        if state in self.wide:
            self.wide[state][symbol] = target
            return
        at, count = self.chain[state], 0
        while at >= 0 and self.symbols[at] != symbol:
            at, count = self.after[at], count + 1
        if at >= 0:
            self.targets[at] = target
        elif count >= WIDE:
            self.wide[state] = dict(self._others(state)) | {symbol: target}
        else:
            for values, value in ((self.symbols, symbol), (self.targets, target), (self.after, self.chain[state])):
                values.append(value)
            self.chain[state] = len(self.symbols) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state that ``symbol`` leads to, for strings one longer than those of ``state`` only."""
        target = self._follow(state, symbol)
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target])
        for pair in ((self.symbol[target], self.target[target]), *self._others(target)):
            if pair[0] >= 0:
                self._lead(copy, *pair)
        self.link[target] = copy
        while state >= 0 and self._follow(state, symbol) == target:
            self._lead(state, symbol, copy)
            state = self.link[state]
        return copy

    def _extend(self, last: int, symbol: int) -> int:
        if self._follow(last, symbol) >= 0:
            return self._split(last, symbol)
        new = self._new(self.length[last] + 1, 0)
        while last >= 0 and self._follow(last, symbol) < 0:
            self._lead(last, symbol, new)
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, symbol)
        return new

    def occurrences(self, symbols: Iterable[int]) -> tuple[list[tuple[int, int]], set]:
        """Merged spans [start, end) of all windows in ``symbols``, and the items they are from."""
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        state = matched = 0
        for end, symbol in enumerate(symbols, 1):
            while (target := self._follow(state, symbol)) < 0 and state:
                state = self.link[state]
                matched = self.length[state]
            if target < 0:
                continue
            state, matched = target, matched + 1
            longest = 0
            if matched >= self.width:
                longest = self.width
                holding = self._holding(state, self.width)
                found |= self.holders.get(holding) or {self.holder[holding]}
            at = state if self.whole else 0
            while at > 0:
                for length, number in self.whole.get(at, ()):
                    if length <= matched:
                        longest = max(longest, length)
                        found.add(number)
                at = self.link[at]
            if longest:
                start = end - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, {self.names[number] for number in found}
