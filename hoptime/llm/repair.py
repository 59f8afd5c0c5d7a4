"""Re-Pair grammar compression of token ids.

Pairs of neighbouring ids that occur more than once are replaced by new
symbols, again and again, until no pair repeats. A shard stores one rule (a
pair) and one expansion length per symbol, so any range of ids can be decoded
without expanding what stands before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Grammar:
    """``symbols`` below ``base`` are ids; ``base + i`` stands for ``rules[i]``."""

    base: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def length_of(self, symbols: np.ndarray) -> np.ndarray:
        out = np.ones(len(symbols), dtype=np.int64)
        inner = symbols >= self.base
        out[inner] = self.lengths[symbols[inner] - self.base]
        return out


def _by_pair(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal pairs of symbols next to each other, and the pairs in it, ``bits`` for each symbol."""
    pairs = left.astype(np.uint64)
    pairs <<= np.uint64(bits)
    pairs |= right
    place = len(pairs).bit_length()
    if 2 * bits + place > 64:
        order = np.argsort(pairs, kind="stable")
        return order, pairs[order]
    pairs <<= np.uint64(place)  # sorting plain numbers is much faster than finding an order
    pairs |= np.arange(len(pairs), dtype=np.uint64)
    pairs.sort()
    order = (pairs & np.uint64((1 << place) - 1)).view(np.int64)
    pairs >>= np.uint64(place)
    return order, pairs


def _overlapping(at: np.ndarray, follows: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Which pairs of one symbol overlap the pair before: every second one of a run, as in ``aaaa``."""
    overlap, runs = np.zeros(len(at), dtype=bool), np.flatnonzero(same)
    begins = np.ones(len(runs), dtype=bool)
    begins[1:] = follows[runs[:-1]] != at[runs[1:]]
    nth = np.arange(len(runs))
    overlap[runs] = (nth - np.maximum.accumulate(np.where(begins, nth, 0))) % 2 == 1
    return overlap


def compress(ids: np.ndarray) -> Grammar:
    """Build the grammar of one shard of ids.

    Each pass counts all pairs that may repeat and gives every repeated one a
    symbol, which replaces it wherever no more frequent pair overlaps it. The
    most frequent pair is thus always replaced everywhere. Passes end when no
    pair occurs twice without overlapping itself. A pair that yielded at some
    places gets another symbol there if it still repeats. Symbols keep their
    places and know their neighbours, so that late passes touch only the few
    pairs that may still repeat.
    """
    base = int(ids.max()) + 1 if len(ids) else 0
    symbols, next_symbol = ids.astype(np.uint32), base
    rules, lengths = [np.zeros((0, 2), dtype=np.int64)], np.zeros(0, dtype=np.int64)
    may_repeat = np.ones(len(symbols), dtype=bool)  # a pair seen once stays single until a neighbour is replaced
    stands, last = may_repeat.copy(), len(symbols) - 1
    before, after = np.arange(-1, len(symbols)), np.arange(1, len(symbols) + 1)
    while last > 0:
        may_repeat[last] = False  # nothing follows
        at = np.flatnonzero(may_repeat)
        follows = after[at]
        left, right = symbols[at], symbols[follows]
        overlap, waiting = _overlapping(at, follows, left == right), at[:0]
        if overlap.any():
            waiting, apart = at[overlap], np.flatnonzero(~overlap)
            at, left, right = at[apart], left[apart], right[apart]
        if not len(at):
            break
        bits = next_symbol.bit_length()
        order, pairs = _by_pair(left, right, bits)
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        count = np.diff(np.append(first, len(pairs)))
        # Repeated pairs are numbered from 1 by their count, then by their symbols, so that no two tie.
        often = np.flatnonzero(count > 1)
        often = often[np.sort((count[often] << 32) | np.arange(len(often))) & 0xFFFFFFFF]
        number = np.zeros(len(count), dtype=np.int32)
        number[often] = np.arange(1, len(often) + 1)
        pair = np.empty(len(at), dtype=np.int32)
        pair[order] = np.repeat(number, count)
        repeats = np.flatnonzero(pair)
        at, pair = at[repeats], pair[repeats]
        may_repeat[:] = False
        may_repeat[at] = may_repeat[waiting] = True
        touch, wins = after[at[:-1]] == at[1:], np.ones(len(at), dtype=bool)
        wins[1:] &= ~touch | (pair[1:] > pair[:-1])
        wins[:-1] &= ~touch | (pair[:-1] > pair[1:])
        wins = np.flatnonzero(wins)
        at, pair = at[wins], pair[wins]
        used = np.flatnonzero(np.bincount(pair) > 1)
        if not len(used):
            break
        name = np.zeros(len(often) + 1, dtype=np.uint32)
        name[used] = next_symbol + np.arange(len(used), dtype=np.uint32)
        names = name[pair]
        at, names = at[names > 0], names[names > 0]
        sides = pairs[first[often[used - 1]]]
        new = np.stack([sides >> np.uint64(bits), sides & np.uint64((1 << bits) - 1)], axis=1).astype(np.int64)
        part = np.ones(new.shape, dtype=np.int64)
        part[new >= base] = lengths[new[new >= base] - base]
        rules.append(new)
        lengths = np.concatenate([lengths, part.sum(axis=1)])
        next_symbol += len(used)
        symbols[at] = names
        gone = after[at]
        follows = after[gone]
        after[at], before[follows] = follows, at
        may_repeat[at] = may_repeat[np.maximum(before[at], 0)] = True
        may_repeat[gone] = stands[gone] = False
        last = before[-1] if follows[-1] == len(symbols) else last
    return Grammar(base, np.concatenate(rules).astype(np.uint32), lengths.astype(np.uint32), symbols[stands])


def expand(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for.

    Each symbol's place in the result is known from the expansion lengths, so
    ids are written at once and only the symbols among them are opened further.
    """
    lengths = grammar.length_of(symbols)
    place, out = np.cumsum(lengths) - lengths, np.empty(int(lengths.sum()), dtype="<u4")
    while len(symbols):
        inner = symbols >= grammar.base
        out[place[~inner]] = symbols[~inner]
        pairs = grammar.rules[symbols[inner] - grammar.base]
        place = np.repeat(place[inner], 2)
        place[1::2] += grammar.length_of(pairs[:, 0])
        symbols = pairs.ravel()
    return out


def decode_range(grammar: Grammar, start: int, length: int) -> np.ndarray:
    """Ids ``start`` to ``start + length``, expanding only the symbols that cover them."""
    ends = np.cumsum(grammar.length_of(grammar.symbols))
    first, last = np.searchsorted(ends, [start, start + length - 1], side="right")
    if length <= 0:
        return np.zeros(0, dtype="<u4")
    before = int(ends[first - 1]) if first else 0
    return expand(grammar, grammar.symbols[first:last + 1])[start - before:start - before + length]
