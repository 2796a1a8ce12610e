"""Cheapest repairs of many conversations at once, on the grammar that their turns share.

A turn is a symbol: its role and its fault. Re-Pair replaces frequent pairs of neighbours by new symbols
until each conversation is a single one. What a symbol costs depends only on the role that comes before it
and the role that it ends with, so each has one small matrix, the min-plus product of its two halves'. An
entry also ranks its edits among those of the matrix and points to the role between the halves: ties
are settled without spelling edits out, and they are spelt only for the entries that are used.

Before a turn, the last role kept is: none yet, system, user or assistant. A repaired conversation has an
optional system turn, then user and assistant in turns, or is empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

ROLES = ("system", "user", "assistant")
FAULTS = ("blank", "duplicate", "truncated")
#: Costs of edits, and what a truncated turn costs if it stays.
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: The letters that stand for a turn: four roles (the last is any other) by four faults (the first is none).
LETTERS = "ABCDEFGHIJKLMNOP"
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {_NONE: _USER, _SYSTEM: _USER, _ASSISTANT: _USER, _USER: _ASSISTANT}
_NEVER = 1 << 40
#: Role pairs that may stand side by side.
_LEGAL = np.zeros((4, 4), dtype=bool)
_LEGAL[[0, 1, 2], [1, 2, 1]] = True


class Plan(NamedTuple):
    """Faults of a conversation by kind, neighbours whose roles don't fit, and its cheapest repair.

    `audit` has an initial for each edit: Keep, Rerole, Delete, Insert.
    """

    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str


def letter(role: int, fault: int) -> str:
    return LETTERS[4 * role + fault]


def _turn_edits(role: int, fault: int) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest edits of one turn, by the role before and after: insertions before it, then its own edit."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        at, cost, text = before, 0, ""
        for _ in range(3):
            ways = [(at, DELETE, "D")]
            if fault not in (1, 2):
                stays = TRUNCATED if fault == 3 else 0
                ways.append((_AFTER[at], stays + RENAME, "R"))
                if (role == 0 and at == _NONE) or (role in (1, 2) and _AFTER[at] == role + 1):
                    ways.append((role + 1, stays, "K"))
            for after, price, edit in ways:
                way = (cost + price, text + edit)
                found[before, after] = min(found.get((before, after), way), way)
            at, cost, text = _AFTER[at], cost + INSERT, text + "I"
    return found


class Grammar:
    """Symbols with their halves and matrices. The first ones are single turns."""

    def __init__(self):
        turns = [_turn_edits(role, fault) for role in range(4) for fault in range(4)]
        self.costs = np.full((len(turns), 4, 4), _NEVER)
        self.ranks = np.zeros((len(turns), 4, 4), dtype=np.int64)
        self.between = np.zeros((len(turns), 4, 4), dtype=np.int8)
        self.halves = np.zeros((len(turns), 2), dtype=np.int64)
        self.texts = np.full((len(turns), 4, 4), "", dtype=object)
        for number, edits in enumerate(turns):
            order = sorted({text for _, text in edits.values()})
            for (before, after), (cost, text) in edits.items():
                self.costs[number, before, after] = cost
                self.ranks[number, before, after] = order.index(text)
                self.texts[number, before, after] = text
        self._known: dict[int, int] = {}

    def add(self, pairs: np.ndarray) -> np.ndarray:
        """The symbols of pairs (left << 32 | right), made if they are new."""
        new = np.array([pair for pair in pairs.tolist() if pair not in self._known], dtype=np.int64)
        self._known.update(zip(new.tolist(), range(len(self.costs), len(self.costs) + len(new))))
        left, right = new >> 32, new & 0xFFFFFFFF
        # By role before, between and after. Of equal costs, the least edits count, left half first: all
        # edits of a symbol end with that of its last turn, so none is the beginning of another.
        cost = self.costs[left][:, :, :, None] + self.costs[right][:, None, :, :]
        order = self.ranks[left][:, :, :, None] * 16 + self.ranks[right][:, None, :, :]
        key = np.minimum(cost, _NEVER) * 256 + order
        between = key.argmin(axis=2)
        best = np.take_along_axis(key, between[:, :, None, :], axis=2)[:, :, 0, :]
        order = (best % 256).reshape(-1, 16)
        ranks = (order[:, :, None] > order[:, None, :]).sum(axis=2).reshape(-1, 4, 4)
        self.costs = np.concatenate([self.costs, best // 256])
        self.ranks = np.concatenate([self.ranks, ranks])
        self.between = np.concatenate([self.between, between.astype(np.int8)])
        self.halves = np.concatenate([self.halves, np.stack([left, right], axis=1)])
        return np.array([self._known[pair] for pair in pairs.tolist()], dtype=np.int64)

    def reduce(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """One symbol for each owner. Its symbols stand together.

        Each sweep replaces every pair that overlaps no more frequent one; in a run of equal pairs, every second.
        """
        while len(symbols) > 1 and (owner[1:] == owner[:-1]).any():
            pairs = symbols[:-1] << 32 | symbols[1:]
            pairs[owner[1:] != owner[:-1]] = -1
            kinds, kind, count = np.unique(pairs, return_inverse=True, return_counts=True)
            # Equally frequent pairs are ordered by a hash, as an order by number could leave one pair a sweep.
            mixed = (kinds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
            weight = np.empty(len(kinds), dtype=np.int64)
            weight[np.lexsort((mixed, count))] = np.arange(1, len(kinds) + 1)
            weight[kinds < 0] = 0
            weight = weight[kind]
            starts = np.flatnonzero(np.diff(weight, prepend=-1))
            run = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(weight)))
            heights = np.concatenate([[0], weight[starts], [0]])
            peak = (heights[1:-1] > heights[:-2]) & (heights[1:-1] > heights[2:])
            chosen = np.flatnonzero(peak[run] & ((np.arange(len(weight)) - starts[run]) % 2 == 0))
            used, which = np.unique(pairs[chosen], return_inverse=True)
            symbols = symbols.copy()
            symbols[chosen] = self.add(used)[which]
            stay = np.ones(len(symbols), dtype=bool)
            stay[chosen + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        return symbols

    def spell(self, symbols: np.ndarray, after: np.ndarray) -> list[str]:
        """The edits of whole conversations, given the role that each ends with."""
        owner, before = np.arange(len(symbols)), np.zeros(len(symbols), dtype=np.int64)
        while (symbols >= len(LETTERS)).any():
            joined = symbols >= len(LETTERS)
            between = self.between[symbols, before, after].astype(np.int64)
            size = 1 + joined
            first = np.cumsum(size) - size
            owner, symbols, halves = np.repeat(owner, size), np.repeat(symbols, size), self.halves[symbols[joined]]
            before, after = np.repeat(before, size), np.repeat(after, size)
            left = first[joined]
            symbols[left], symbols[left + 1] = halves[:, 0], halves[:, 1]
            after[left] = before[left + 1] = between[joined]
        texts = self.texts[symbols, before, after].tolist()
        ends = np.append(np.flatnonzero(np.diff(owner)) + 1, len(owner)).tolist()
        return ["".join(texts[a:b]) for a, b in zip([0, *ends], ends)]


def plan_repairs(conversations: Sequence[str]) -> list[Plan]:
    """Plans of conversations, each given as the letters of its turns. Of equal costs, the least audit counts."""
    filled = [k for k, turns in enumerate(conversations) if turns]
    plans = [Plan(0, 0, 0, 0, 0, "")] * len(conversations)
    if not filled:
        return plans
    turns = np.frombuffer("".join(conversations[k] for k in filled).encode(), dtype=np.uint8).astype(np.int64) - ord("A")
    sizes = np.array([len(conversations[k]) for k in filled])
    owner = np.repeat(np.arange(len(filled)), sizes)
    counts = [np.bincount(owner[turns % 4 == fault], minlength=len(filled)) for fault in (1, 2, 3)]
    roles = turns // 4
    clash = (owner[1:] == owner[:-1]) & ~_LEGAL[roles[:-1], roles[1:]]
    counts.append(np.bincount(owner[1:][clash], minlength=len(filled)))
    grammar = Grammar()
    whole = grammar.reduce(turns, owner)
    # What is still to insert at the end, by the last role: nothing, user and assistant, or assistant.
    missing = np.array([0, 2, 1, 0])
    key = (grammar.costs[whole, 0] + INSERT * missing) * 64 + grammar.ranks[whole, 0] * 4 + missing
    after = key.argmin(axis=1)
    cost = (key.min(axis=1) // 64).tolist()
    audits = [a + "I" * n for a, n in zip(grammar.spell(whole, after), missing[after].tolist(), strict=True)]
    for row in zip(filled, *(c.tolist() for c in counts), cost, audits, strict=True):
        plans[row[0]] = Plan(*row[1:])
    return plans


def kept_turns(turns: str, audit: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn after the repair: which one it was (null if inserted), and its new role (null if kept)."""
    places: list[int | None] = []
    roles: list[str | None] = []
    place, last = -1, _NONE
    for edit in audit:
        place += edit != "I"
        if edit == "D":
            continue
        last = _SYSTEM if edit == "K" and turns[place] < "E" else _AFTER[last]
        places.append(None if edit == "I" else place)
        roles.append(None if edit == "K" else ROLES[last - 1])
    return places, roles
