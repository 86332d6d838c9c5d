"""Runs of words that repeat with a period, such as looping boilerplate or stuck generators.

A run is a stretch of consecutive words with a smallest period, at least twice as
long as that period, that cannot be extended.  Every run of period q holds a word
equal to the one q later on a grid of about q words, so a text of n words has about
n log n places to look at.  From each match, the run's ends follow from two
longest-common-extension queries.  These sort only the suffixes at positions of a
difference cover: after comparing a few words, both positions lie in the cover, and
the smallest common prefix between them in sorted order is the answer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sparkfold.llm.texts import text_slices, whole_text

MIN_WORDS = 12
# Every difference modulo 21 occurs between two of these residues.
MODULUS, COVER = 21, np.array([0, 1, 6, 8, 18])
GRID_BLOCK = 1 << 19  # places looked at together; bounds the memory of a task

_IN_COVER = np.isin(np.arange(MODULUS), COVER)
_INDEX = np.cumsum(_IN_COVER) - 1
# By both residues: how many words further both positions lie in the cover.
_TO_COVER = np.array([[next(k for k in range(MODULUS) if _IN_COVER[(a + k) % MODULUS] and _IN_COVER[(b + k) % MODULUS])
                       for b in range(MODULUS)] for a in range(MODULUS)])


class CommonPrefixes:
    """How many words agree from two positions of one text on.

    ``words`` holds numbers from 1 on, with at least `MODULUS` zeros around every text.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        at = (np.arange(0, len(words) - 2 * MODULUS, MODULUS)[:, None] + COVER).ravel()
        levels = self._sorted_samples(at)
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        common = self._between(at, levels, order[:-1], order[1:])
        self.least = [common.astype(np.int32)]
        while len(self.least[-1]) > 1 << len(self.least) - 1:
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _sorted_samples(self, at: np.ndarray) -> list[np.ndarray]:
        """Ranks of the suffixes at the sampled positions by their first 21, 42, 84... words.

        Suffixes of different texts are never compared, and only ties are sorted again.
        """
        text = np.cumsum(self.words == 0)[at]
        rank = np.searchsorted(text, text)
        tied = np.arange(len(at))
        bits = int(self.words.max(initial=1)).bit_length()
        packed = 63 // bits
        for start in range(0, MODULUS, packed):
            key = np.zeros(len(tied), np.int64)
            for k in range(start, min(start + packed, MODULUS)):
                key = key << bits | self.words[at[tied] + k]
            tied = _split_ties(rank, tied, key)
        levels, step = [rank], len(COVER)
        while len(tied):
            rank = rank.copy()
            tied = _split_ties(rank, tied, levels[-1][tied + step])
            levels.append(rank)
            step *= 2
        return levels

    def _between(self, at: np.ndarray, levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that neighbours in sorted order have in common."""
        moved = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            moved += (levels[level][a + moved] == levels[level][b + moved]) * (len(COVER) << level)
        return moved // len(COVER) * MODULUS + self._compared(at[a + moved], at[b + moved], np.full(len(a), MODULUS))

    def _compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from both positions on, up to ``most``, by looking at them."""
        common, live = np.zeros(len(i), np.int64), np.flatnonzero(most > 0)
        for k in range(MODULUS):
            live = live[self.words[i[live] + k] == self.words[j[live] + k]]
            common[live] += 1
            live = live[most[live] > k + 1]
            if not len(live):
                break
        return common

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal words from the different positions ``i`` and ``j`` on."""
        most = _TO_COVER[i % MODULUS, j % MODULUS]
        common = self._compared(i, j, most)
        on = np.flatnonzero(common == most)
        a, b = (self.rank[p // MODULUS * len(COVER) + _INDEX[p % MODULUS]] for p in (i[on] + most[on], j[on] + most[on]))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            here = level == k
            common[on[here]] += np.minimum(self.least[k][low[here]], self.least[k][high[here] - (1 << k)])
        return common


def _split_ties(rank: np.ndarray, tied: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Orders the suffixes ``tied`` in rank by ``key``; returns those still tied."""
    order = np.lexsort((key, rank[tied]))
    tied, key = tied[order], key[order]
    old, place = rank[tied], np.arange(len(tied))
    group = np.append(True, old[1:] != old[:-1])[:len(tied)]
    part = group | np.append(True, key[1:] != key[:-1])[:len(tied)]
    rank[tied] = old + np.maximum.accumulate(np.where(part, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
    return tied[~(part & np.append(part[1:], True)[:len(tied)])]


def grid_places(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(position, period, step): for every period, positions of each text that no run of it can avoid."""
    halves = np.where(sizes >= MIN_WORDS, sizes // 2, 0)
    text = np.repeat(np.arange(len(sizes)), halves)
    period = np.arange(1, len(text) + 1) - np.repeat(np.cumsum(halves) - halves, halves)
    step = np.maximum(period, MIN_WORDS - period)
    places = (sizes[text] - period - 1) // step + 1
    ends = np.cumsum(places)
    at = 0
    while at < len(period):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] - places[at] + GRID_BLOCK, "right")))
        own = np.repeat(np.arange(at, stop), places[at:stop])
        number = np.arange(len(own)) - (ends[own] - places[own] - ends[at] + places[at])
        yield starts[text[own]] + number * step[own], period[own], step[own]
        at = stop


def find_runs(texts: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(start, length, period) of the runs of each text, by start, then period; words are numbers from 1 on."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = MODULUS + np.cumsum(sizes + MODULUS) - sizes - MODULUS
    words = np.zeros(int((sizes + MODULUS).sum()) + 4 * MODULUS, np.int64)
    for start, text in zip(starts.tolist(), texts):
        words[start:start + len(text)] = text
    found = []
    ahead = back = None
    for i, period, step in grid_places(starts, sizes):
        equal = np.flatnonzero(words[i] == words[i + period])
        i, period, step = i[equal], period[equal], step[equal]
        if not len(i):
            continue
        if ahead is None:
            ahead, back = CommonPrefixes(words), CommonPrefixes(np.append(words[::-1], np.zeros(2 * MODULUS, np.int64)))
        after, before = ahead(i, i + period), back(len(words) - i, len(words) - i - period)
        long = after + before >= step
        found.append(np.stack([i - before, after + before + period, period])[:, long])
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A stretch found with several periods has the smallest of them.
    first = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    cuts = np.searchsorted(start, starts).tolist()
    return [(start[a:b] - s, length[a:b], period[a:b]) for a, b, s in zip(cuts, [*cuts[1:], len(start)], starts.tolist())]


def _kept(size: int, runs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """False for the words that only repeat an earlier period of a run."""
    start, length, period = runs
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return np.cumsum(change[:-1]) == 0


def periodic_runs(text: Column | str) -> Column:
    """struct<runs, collapsed>: the runs of at least 12 words, and the text without their repetitions.

    Words lie between ASCII white space and are numbered from 0.  ``runs`` is an
    array of (start, length, period) by start, then period.  ``collapsed`` holds the
    words outside repeated periods, joined by one space.  Null, empty and blank texts
    have no runs and an empty ``collapsed``.
    """
    run = "struct<start: bigint, length: bigint, period: bigint>"

    @arrow_udf(f"struct<runs: array<{run}>, collapsed: string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
            sizes, collapsed = [0], []
            for part in text_slices(batch):
                number = defaultdict(count(1).__next__).__getitem__
                split = [t.encode().split() for t in part]
                for words, runs in zip(split, find_runs([np.fromiter(map(number, ws), np.int64, len(ws)) for ws in split])):
                    for column, values in zip(columns, runs):
                        column.append(values)
                    sizes.append(len(runs[0]))
                    collapsed.append(b" ".join(compress(words, _kept(len(words), runs).tolist()) if sizes[-1] else words))
            rows = pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), rows)
            yield pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return find(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the number of runs, the longest one, and digests.

    Of equally long runs the first counts, then the one with the smaller period;
    without runs its columns are null.  ``runs_sha256`` covers a line
    ``start,length,period`` for each run, ``collapsed_sha256`` the text without repetitions.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return docs.select("doc_id", periodic_runs(whole_text()).alias("found")).select("doc_id", "found.*") \
        .select("doc_id", "runs", "collapsed", longest.alias("longest")) \
        .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                F.floor(F.lit(1000) * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
                F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
