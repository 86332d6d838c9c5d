"""Byte-pair merging of many words at once on flat numpy arrays."""

from __future__ import annotations

import numpy as np

# Multiplier that joins two symbol ids in one key; larger than any id in use.
_WIDTH = 1 << 22
_NO_RANK = np.iinfo(np.int64).max
_SLOT_BITS = 19  # of the hash table over the pairs; vocabularies have some 50,000


class PairTable:
    """The mergeable pairs of a vocabulary: left id, right id, merged id and rank.

    Lower ranks merge first; equal ranks merge from the left.  ``together`` marks
    pairs whose merged symbol can only join others at a higher rank: every
    occurrence of such a pair in a word may merge in the same round.
    """

    def __init__(self, left, right, merged, rank):
        left, right, merged, rank = (np.asarray(x, np.int64) for x in (left, right, merged, rank))
        order = np.argsort(left * _WIDTH + right)
        self.keys = (left * _WIDTH + right)[order]
        self.merged = merged[order]
        self.slots = np.full(1 << _SLOT_BITS, -1, np.int32)
        waiting = np.arange(len(self.keys))
        slot = self._slot(self.keys)
        while len(waiting):
            free = np.flatnonzero(self.slots[slot] < 0)
            taken, first = np.unique(slot[free], return_index=True)
            self.slots[taken] = waiting[free[first]]
            rest = np.ones(len(waiting), bool)
            rest[free[first]] = False
            waiting, slot = waiting[rest], (slot[rest] + 1) % len(self.slots)
        self.rank = np.append(rank[order], _NO_RANK)
        best = np.full(max(left.max(), right.max(), merged.max()) + 1, _NO_RANK)
        np.minimum.at(best, left, rank)
        np.minimum.at(best, right, rank)
        self.together = best[self.merged] > self.rank[:-1]

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The row of each pair, or the row after the last where the pair cannot merge."""
        keys = left * _WIDTH + right
        slot = self._slot(keys)
        row = self.slots[slot].astype(np.int64)
        other = np.flatnonzero((row >= 0) & (self.keys[row] != keys))
        slot = slot[other]
        while len(other):  # taken by another pair: look at the next slot
            slot = (slot + 1) % len(self.slots)
            row[other] = found = self.slots[slot]
            on = (found >= 0) & (self.keys[found] != keys[other])
            other, slot = other[on], slot[on]
        row[row < 0] = len(self.keys)
        return row

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def merge_rounds(symbols: np.ndarray, lengths: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge every word until no pair remains.

    ``symbols`` holds the words one after another, ``lengths`` their sizes (at
    least 1).  Each round finds the lowest pair rank of every word, merges its
    leftmost occurrence (all that do not overlap, where ``together`` allows it)
    in all words at once, and compacts the arrays.  Returns the same layout.
    """
    word = np.repeat(np.arange(len(lengths)), lengths)
    symbols = symbols.astype(np.int64)
    done_words, done_symbols = [], []

    def pairs(at: np.ndarray) -> np.ndarray:
        after = np.minimum(at + 1, len(symbols) - 1)
        row = table.find(symbols[at], symbols[after])
        row[(after == at) | (word[at] != word[after])] = len(table.keys)
        return row

    pair = pairs(np.arange(len(symbols)))
    while len(symbols):
        rank = table.rank[pair]
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
        open_ = best < _NO_RANK
        if not open_.all():
            done_words.append(word[~open_])
            done_symbols.append(symbols[~open_])
            word, symbols, pair, rank, best = (x[open_] for x in (word, symbols, pair, rank, best))
            if not len(symbols):
                break
        at = np.flatnonzero(rank == best)
        first = np.append(True, word[at[1:]] != word[at[:-1]])
        index = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.append(True, at[1:] != at[:-1] + 1), index, 0))
        at = at[first | (table.together[pair[at]] & ((index - run) % 2 == 0))]
        symbols[at] = table.merged[pair[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        word, symbols, pair = word[keep], symbols[keep], pair[keep]
        at = at - np.arange(len(at))
        pair[at] = pairs(at)
        before = at[at > 0] - 1
        pair[before] = pairs(before)
    if not done_words:
        return symbols, np.zeros(len(lengths), np.int64)
    word = np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    return np.concatenate(done_symbols)[order], np.bincount(word, minlength=len(lengths))
