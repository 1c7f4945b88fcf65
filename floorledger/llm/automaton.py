"""One deterministic automaton for many text patterns, run over bytes.

Patterns use a small, common part of regular expressions: characters, classes, groups, ``|``,
``?``, ``*``, ``+`` and ``{n,}``, in ASCII. Subset construction follows all patterns at once;
states that behave alike are then merged, and what remains is one array of transitions.

For each pattern the automaton finds what a leftmost search for longest, non-overlapping matches
finds. One pass can only do so if a match, once complete, is complete after each further character
too, and if no later start completes a match while an earlier one is still open. Other patterns
are refused with a ``ValueError``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_TOKEN = re.compile(r"(?P<set>\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9A-Fa-f]{2}|\\.|[^\\()|?*+{}\[\]])|(?P<sign>[()|?*+]|\{[0-9]+,\})")


class Positions:
    """A pattern as character positions: where matches start and end, and what follows what."""

    def __init__(self, pattern: str):
        self.chars: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        self._tokens = [(m.lastgroup, m[0]) for m in _TOKEN.finditer(pattern)]
        if not pattern.isascii() or "".join(t for _, t in self._tokens) != pattern:
            raise ValueError(f"not in the supported syntax: {pattern}")
        empty, first, last = self._build(self._choice())
        if empty or self._tokens:
            raise ValueError(f"matches the empty text or has an open group: {pattern}")
        self.first, self.last = frozenset(first), frozenset(last)
        self._known: dict[tuple, frozenset[int]] = {}

    def _peek(self) -> str:
        return self._tokens[0][1] if self._tokens and self._tokens[0][0] == "sign" else ""

    def _choice(self) -> tuple:
        options = [self._sequence()]
        while self._peek() == "|":
            self._tokens.pop(0)
            options.append(self._sequence())
        return ("choice", options)

    def _sequence(self) -> tuple:
        parts = []
        while self._tokens and self._peek() not in ("|", ")"):
            kind, token = self._tokens.pop(0)
            if kind == "set":
                part = ("set", frozenset(c for c in range(128) if re.fullmatch(token, chr(c), re.DOTALL)))
            elif token == "(":
                part = self._choice()
                if self._peek() != ")":
                    raise ValueError("a group is not closed")
                self._tokens.pop(0)
            else:
                raise ValueError(f"nothing to repeat before {token}")
            sign = self._peek()
            if sign and sign not in "()|":
                self._tokens.pop(0)
                least = int(sign[1:-2]) if sign[0] == "{" else int(sign == "+")
                more = ("optional", part) if sign == "?" else ("repeat", part)
                parts += [part] * (least - 1) + [more if least else ("optional", more)]
            else:
                parts.append(part)
        return ("sequence", parts)

    def _build(self, node: tuple) -> tuple[bool, set[int], set[int]]:
        """Whether the node matches the empty text, and its first and last positions."""
        kind, inner = node
        if kind == "set":
            self.chars.append(inner)
            self.follow.append(set())
            return False, {len(self.chars) - 1}, {len(self.chars) - 1}
        if kind in ("optional", "repeat"):
            empty, first, last = self._build(inner)
            if kind == "repeat":
                for p in last:
                    self.follow[p] |= first
            return empty or kind == "optional", first, last
        if kind == "choice":
            built = [self._build(n) for n in inner]
            return any(b[0] for b in built), set().union(*(b[1] for b in built)), set().union(*(b[2] for b in built))
        empty, first, last = True, set(), set()
        for n in inner:
            e, f, l = self._build(n)
            for p in last:
                self.follow[p] |= f
            first, last, empty = first | f if empty else first, last | l if e else l, empty and e
        return empty, first, last

    def step(self, at: frozenset[int] | None, byte: int, back: bool = False) -> frozenset[int]:
        """Positions that match ``byte`` after those in ``at`` or at a start; with ``back``, before those or at an end."""
        key = at, byte, back
        if key not in self._known:
            if at is None:
                near = self.last if back else self.first
            elif back:
                near = {p for p, ahead in enumerate(self.follow) if ahead & at}
            else:
                near = set().union(*(self.follow[p] for p in at))
            self._known[key] = frozenset(p for p in near if byte in self.chars[p])
        return self._known[key]

    def advance(self, state: tuple, byte: int) -> tuple:
        """The search after one more byte: open attempts, oldest first, or the one that is complete."""
        if state and state[0] <= self.last:
            longer = self.step(state[0], byte)
            if longer:
                if not longer <= self.last:
                    raise ValueError("a complete match must stay complete while it grows")
                return (longer,)
            state = ()
        attempts, seen = [], set()
        for attempt in (*state, None):
            attempt = self.step(attempt, byte) - seen
            if attempt & self.last:
                if attempts or not attempt <= self.last:
                    raise ValueError("a match completes while an earlier or longer one is open")
                return (attempt,)
            if attempt:
                attempts.append(attempt)
                seen |= attempt
        return tuple(attempts)

    def start_of(self, data: bytes, end: int, floor: int) -> int:
        """Start of the longest match that ends at ``end`` and doesn't reach before ``floor``."""
        at, place, start = None, end, end
        while place > floor:
            at = self.step(at, data[place - 1], back=True)
            if not at:
                break
            place -= 1
            if at & self.first:
                start = place
        return start


class Automaton:
    """All patterns in one array of transitions; ``matches`` reads every byte once."""

    def __init__(self, patterns: list[str]):
        self.rules = [Positions(p) for p in patterns]
        kinds: dict[tuple, int] = {}  # bytes that no pattern tells apart
        kind_of = np.array([kinds.setdefault(tuple(b in c for r in self.rules for c in r.chars), len(kinds)) for b in range(256)])
        samples = [int(np.argmax(kind_of == k)) for k in range(len(kinds))]
        states = {((),) * len(self.rules): 0}
        order, table = list(states), []
        for state in order:  # grows while new states are found
            row = []
            for byte in samples:
                after = tuple(rule.advance(s, byte) for rule, s in zip(self.rules, state))
                if after not in states:
                    states[after] = len(order)
                    order.append(after)
                row.append(states[after])
            table.append(row)
        complete = [tuple(i for i, s in enumerate(state) if s and s[0] <= self.rules[i].last) for state in order]
        self._merge(np.array(table), complete, kind_of)

    def _merge(self, table: np.ndarray, complete: list[tuple[int, ...]], kind_of: np.ndarray) -> None:
        """Keep one state of those that no text tells apart, states without a match first."""
        names = sorted(set(complete), key=lambda c: (len(c) > 0, c))
        group = np.array([names.index(c) for c in complete])
        count = len(names)
        while True:
            _, kept, group = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
            group = group.reshape(-1)
            if len(kept) == count:
                break
            count = len(kept)
        self.complete = [complete[k] for k in kept]
        self.first_complete = sum(not c for c in self.complete) << 8
        self.start = int(group[0]) << 8
        self.table = group[table[kept]][:, kind_of].astype(np.int32).reshape(-1)

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """Text, pattern, start and end of each match, by text and end."""
        states = np.arange(len(self.complete)).astype(object) << 8  # one number object a state, which stays in the processor's cache
        table, first_complete = states[self.table].tolist(), self.first_complete
        for number, data in enumerate(texts):
            state, open_now, floors = self.start, (), [0] * len(self.rules)
            ends = []
            for at, byte in enumerate(data):
                state = table[state | byte]
                if open_now or state >= first_complete:
                    complete = self.complete[state >> 8]
                    ends += [(rule, at) for rule in open_now if rule not in complete]
                    open_now = complete
            for rule, end in ends + [(rule, len(data)) for rule in open_now]:
                yield number, rule, self.rules[rule].start_of(data, end, floors[rule]), end
                floors[rule] = end
