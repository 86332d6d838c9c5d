"""A byte model that mixes hashed-context predictions bit by bit.

Three contexts predict every bit of a text: the last three bytes, the last five,
and the current word so far.  What followed each context is counted over the whole
training corpus.  Every context met there has a slot of its own in a hash table,
which grows with their number; a check value tells it from contexts never met.
The slot leads to the log-odds of the next byte's bits.  A logistic mixer adds the
predictions with weights gated by the position of the bit and by whether the word
is known.  From a text's first byte to its end, the weights of this sum and of the
word's own prediction are refined after every few bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CONTEXTS = 3
SHARDS = 256  # of one context's table, and of the counted windows
END = 0xFF  # closes a text; no UTF-8 text holds it
WORD_BYTES = 8  # of a longer word, the last ones are the context
SHARED_BITS = 24  # of a context; shorter ones lie in the windows of several shards
ORDERS = np.uint64(24), np.uint64(40)  # bits of the contexts of the last bytes
BLOCK = 1 << 13
MIXED_BYTES = 1 << 17  # of all texts, mixed at once; bounds the memory
SIDE_BY_SIDE = 128  # texts mixed at once
STRIDE = 32  # bytes after which a text's weights are refined
KEPT_BITS = 20  # of the number of predictions kept for reuse
SCALE = 8.0  # cells hold log-odds times this
RATE = 0.003
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.uint64(0xFF)
_PLACE = np.uint64(0x00FFFFFFFFFFFF00)
_HALF = np.uint64(0xFFFFFFFF)
_AHEAD = np.arange(1, 9)
# By byte: how far the cells of the second to fourth bit of its high and of its low half
# lie in the first, first and second eight cells, in bits.
_SHIFTS = np.array([[[(2 | half >> 3) * 8, (4 | half >> 2) * 8, (half >> 1) * 8] for half in (value >> 4, value & 15)]
                    for value in range(256)], np.uint64).transpose(1, 2, 0).copy()
# By byte: -1 for each bit that is 0, else 0.
_TURNED = -(np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1 ^ 1).astype(np.int8)
# By half-byte: the bits of the smaller ones.
_SMALLER = ((1 << np.arange(16)) - 1).astype(np.uint64)


def flat_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each after eight end marks and closed by one; and the first byte of each."""
    data = np.frombuffer(b"".join([b"\xff" * 8 + t + b"\xff" for t in texts]), np.uint8)
    lengths = np.array([len(t) + 9 for t in texts])
    return data, np.cumsum(lengths) - lengths + 8


def word_bits(data: np.ndarray) -> np.ndarray:
    """By position: bits of the word up to there, with the gap before it."""
    inside = ((data > 32) & (data != END)).view(np.uint8)
    words, longer = np.full(len(data), 8, np.uint8), inside * np.uint8(8)
    for length in range(1, WORD_BYTES):
        words += longer
        longer[length:] *= inside[:-length]
    return words


def last_bytes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes before the positions ``at``, the last one highest."""
    return np.ndarray(len(data) - 8, "<u8", data, strides=(1,))[at - 8]


def context_hashes(data: np.ndarray, words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """`hashed_contexts` of what stands before the positions ``at``."""
    return hashed_contexts(last_bytes(data, at), words[at - 1])


def hashed_contexts(last: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes (contexts x bytes) of the contexts that end with the bytes ``last``; their last byte is 0.

    The first byte is the shard.  It follows from the last three bytes, so that a shard
    has all contexts of its windows; words of less than three bytes are in the first one.
    """
    hashes, shards = np.empty((CONTEXTS, len(last)), np.uint64), window_shards(last) << np.uint64(56)
    for mixed, bits in zip(hashes, (*ORDERS, words.astype(np.uint64))):
        np.right_shift(last, np.uint64(64) - bits, out=mixed)
        mixed += np.uint64(1)
        mixed *= _ODD
        mixed ^= mixed >> np.uint64(29)
        mixed *= _ODD
        mixed >>= np.uint64(8)
        mixed &= _PLACE
        mixed |= shards
    hashes[-1, words < SHARED_BITS] &= _PLACE
    return hashes


def _turns(pairs: np.ndarray) -> np.ndarray:
    """By two bytes: how far the shard lies from the byte after them; a text's start is in the first shard."""
    return ((pairs ^ np.uint64(0xFFFF)) * _ODD >> np.uint64(48)) + np.uint64(1)


def window_shards(last: np.ndarray) -> np.ndarray:
    return (last >> np.uint64(56)) + _turns(last >> np.uint64(40) & np.uint64(0xFFFF)) & _BYTE


def window_keys(data: np.ndarray, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shards and keys of the bytes at ``at`` with the five to eight bytes before them that make up the contexts.

    A key lacks the byte just before, which follows from the shard.
    """
    last = last_bytes(data, at)
    unused = np.uint64(64) - np.maximum(words[at - 1], 40).astype(np.uint64)
    return window_shards(last).astype(np.uint8), last >> unused << unused + np.uint64(8) | data[at]


def keyed_windows(shard: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What `window_keys` were made from: the bytes before, the bits of the word there, and the byte."""
    last = keys >> np.uint64(8) | (np.uint64(shard) - _turns(keys >> np.uint64(48))) << np.uint64(56)
    words, inside = np.full(len(keys), 8, np.uint8), np.ones(len(keys), bool)
    for back in range(WORD_BYTES - 1):
        byte = last >> np.uint64(56 - 8 * back) & _BYTE
        inside &= (byte > 32) & (byte != END)
        words += inside * np.uint8(8)
    return last, words, (keys & _BYTE).astype(np.int64)


def predicting_windows(last: np.ndarray, words: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all that the inputs for the bytes ``values`` depend on, and numbers that bring those of like contexts together.

    That is the byte and the last five to eight before it, which tell how many they are.
    """
    unused, values = np.uint64(64) - np.maximum(words, 40).astype(np.uint64), values.astype(np.uint64)
    window = last >> unused
    order = window << unused
    order ^= values
    window *= _ODD
    window ^= window >> np.uint64(32)
    window += values
    window += np.uint64(1)
    window *= _ODD
    window ^= window >> np.uint64(29)
    window *= _ODD
    return window, order


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, each with the sum of its counts."""
    order = np.argsort(keys, kind="stable")  # merges sorted runs
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


class FollowerCounts:
    """How often each byte followed each window of the bytes before it, which hold all contexts.

    Runs hold the keys of every shard in order with their counts; each run is at
    least twice as long as the next.
    """

    def __init__(self) -> None:
        self.runs: list[list[tuple[np.ndarray, np.ndarray]]] = []

    def __len__(self) -> int:
        return sum(map(_run_length, self.runs))

    def add(self, texts: list[bytes]) -> None:
        data, starts = flat_texts(texts)
        words, at = word_bits(data), _text_bytes(data, starts)
        shards, keys = map(np.concatenate, zip(*(window_keys(data, words, at[i:i + BLOCK]) for i in range(0, len(at), BLOCK))))
        keys = keys[np.argsort(shards, kind="stable")]
        ends = np.cumsum(np.bincount(shards, minlength=SHARDS)).tolist()
        run = []
        for start, end in zip([0, *ends], ends):
            part = keys[start:end]
            part.sort()
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
            run.append((part[first], np.diff(first, append=len(part))))
        self.runs.append(run)
        while len(self.runs) > 1 and _run_length(self.runs[-2]) < 2 * _run_length(self.runs[-1]):
            self.runs[-2:] = [_merged(self.runs[-2:])]

    def windows(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(shard, keys, counts) of all windows."""
        self.runs = [_merged(self.runs)] if self.runs else []
        return [(shard, *part) for run in self.runs for shard, part in enumerate(run) if len(part[0])]

    def shards(self):
        """(shard, keys, counts) of all contexts, the shards numbered through all of them."""
        windows = self.windows()
        shared = shared_contexts(windows)
        for window in windows:
            yield from context_counts(*window, shared)


Counted = tuple[np.ndarray, np.ndarray]  # keys, counts


def _run_length(run: list[Counted]) -> int:
    return sum(len(keys) for keys, _ in run)


def _merged(runs: list[list[Counted]]) -> list[Counted]:
    return [added_up(*map(np.concatenate, zip(*parts))) for parts in zip(*runs)] if len(runs) > 1 else runs[0]


def shared_contexts(windows: list[tuple[int, np.ndarray, np.ndarray]]) -> Counted:
    """What followed the words of less than three bytes: hashes with the byte in their last place, and counts."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for shard, keys, counts in windows:
        last, words, value = keyed_windows(shard, keys)
        short = np.flatnonzero(words < SHARED_BITS)
        found.append((hashed_contexts(last[short], words[short])[-1] | value[short].astype(np.uint64), counts[short]))
    return added_up(*map(np.concatenate, zip(*found)))


def half_inputs(shard: int, keys: np.ndarray, halves: np.ndarray, shared: Counted) -> tuple[np.ndarray, np.ndarray]:
    """`ContextMixer.inputs` of one shard of windows, each half of the texts with the counts of the other, and how often they were met.

    ``halves`` has the counts of both halves (windows x 2), and so has ``shared``.
    """
    windows, counts = keyed_windows(shard, keys), context_counts(shard, keys, halves, shared)
    if shard:
        counts.append((2 * SHARDS, *shared))
    parts = []
    for half in range(2):
        met = np.flatnonzero(halves[:, half])
        others = ContextMixer.counted([(number, k, n[:, 1 - half]) for number, k, n in counts])
        parts.append((others.window_inputs(*(column[met] for column in windows)), halves[met, half]))
    inputs, times = map(np.concatenate, zip(*parts))
    return inputs, times


def context_counts(shard: int, keys: np.ndarray, counts: np.ndarray, shared: Counted) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, keys, counts) of each context in one shard of windows; a key is the hash with the byte in its last place."""
    last, words, value = keyed_windows(shard, keys)
    hashes = hashed_contexts(last, words) | value.astype(np.uint64)
    own = words >= SHARED_BITS
    parts = [(hashes[0], counts), (hashes[1], counts), (hashes[2, own], counts[own])]
    if shard == 0:
        parts[2] = tuple(map(np.concatenate, zip(parts[2], shared)))
    return [(k * SHARDS + shard, *added_up(*part)) for k, part in enumerate(parts)]


def _text_bytes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions of the texts' bytes and end marks, without the marks before each text."""
    real = np.ones(len(data), bool)
    for k in range(1, 9):
        real[starts - k] = False
    return np.flatnonzero(real)


def cell_odds(counts: np.ndarray) -> np.ndarray:
    """Cells (int8) from the counts of the 16 half-bytes of each slot (slots x 16).

    Cell ``n`` of a slot is the node of a binary tree over the half-byte: the
    scaled log-odds that its next bit is 1.  Slots never seen hold 0.
    """
    cells = np.zeros(counts.shape, np.int8)
    for depth in range(4):
        halves = counts.reshape(len(counts), 1 << depth, 2, -1).sum(axis=3)
        odds = np.log((halves[:, :, 1] + 0.1) / (halves[:, :, 0] + 0.1))
        cells[:, 1 << depth:2 << depth] = np.clip(np.rint(odds * SCALE), -127, 127)
    return cells


def shard_table(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slots and cells of one shard from its sorted keys.

    A used slot holds 16 bits of the hash as check value, 16 bits for the high
    half-bytes that followed the context, and 32 for the place of its cells: those
    of the high half-byte, then for each one met those of the low half-byte.  A
    context lies in the first free slot from its hash's place on.  Half of the slots,
    and the last one, stay empty.
    """
    if not len(keys):
        return np.zeros(1, np.uint64), np.zeros((0, 16), np.int8)
    contexts = keys >> np.uint64(8)
    start = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1]))
    # Contexts followed by one byte only, as often, share their cells; most contexts are such.
    single = np.flatnonzero(np.diff(start, append=len(keys)) == 1)
    _, sample, alike = np.unique(counts[start[single]] << 8 | (keys[start[single]] & _BYTE).astype(np.int64), return_index=True, return_inverse=True)
    own = np.ones(len(start), bool)
    own[single] = False
    own[single[sample]] = True

    halves = keys >> np.uint64(4)
    new = np.append(True, halves[1:] != halves[:-1])
    low = np.zeros((np.count_nonzero(new), 16), np.int64)
    low[np.cumsum(new) - 1, keys & np.uint64(15)] = counts
    halves = halves[new]
    hashes = halves >> np.uint64(4) << np.uint64(8)
    new = np.append(True, hashes[1:] != hashes[:-1])
    first, owner = np.flatnonzero(new), np.cumsum(new) - 1
    high = np.zeros((len(first), 16), np.int64)
    high[owner, halves & np.uint64(15)] = low.sum(axis=1)
    number = np.arange(len(first))
    size = np.where(own, np.diff(first, append=len(low)) + 1, 0)
    begin = np.cumsum(size) - size
    begin[single] = begin[single[sample]][alike]
    cells = np.empty((size.sum(), 16), np.int8)
    cells[begin[own]] = cell_odds(high[own])
    kept = np.flatnonzero(own[owner])
    cells[begin[owner[kept]] + kept - first[owner[kept]] + 1] = cell_odds(low[kept])

    met = np.bitwise_or.reduceat(np.uint64(1) << (halves & np.uint64(15)), first)
    hashes = hashes[new]
    place = slot_places(hashes, np.uint64(2 * len(hashes))).astype(np.int64)
    place = number + np.maximum.accumulate(place - number)
    slots = np.zeros(max(2 * len(hashes), place[-1] + 1) + 1, np.uint64)
    slots[place] = check_values(hashes) << np.uint64(48) | met << np.uint64(32) | begin.astype(np.uint64)
    return slots, cells


def slot_places(hashes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Where the search for a context starts among ``size`` slots of its shard; in the order of the hashes."""
    return (hashes >> np.uint64(24) & _HALF) * size >> np.uint64(32)


def check_values(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(8) & np.uint64(0xFFFF)


NO_SUMS = np.zeros((2, 8, CONTEXTS, CONTEXTS + 1))
# Number, (contexts, slots, cells), and both tables compressed.
PackedShard = tuple[int, tuple[int, int, int], bytes, bytes]


@dataclass
class ContextMixer:
    """The tables of all shards and the weights for unknown and known words (2 x contexts * 8).

    ``shards`` holds by shard the number of places, its first slot and its first
    cells.  The first cells of all are those of unknown contexts and hold 0.
    """

    shards: np.ndarray
    slots: np.ndarray
    cells: np.ndarray
    weights: np.ndarray
    kept: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    @classmethod
    def of_sizes(cls, sizes: dict[int, tuple[int, int, int]]) -> ContextMixer:
        """Empty tables for shards with so many contexts, slots and cells."""
        shards = np.zeros((3, CONTEXTS * SHARDS), np.uint64)
        slots, cells = 1, 1  # the first slot is that of shards without contexts
        for shard, (contexts, more_slots, more_cells) in sizes.items():
            shards[:, shard] = 2 * contexts, slots, cells
            slots, cells = slots + more_slots, cells + more_cells
        return cls(shards, np.zeros(slots, np.uint64), np.zeros((cells, 16), np.int8), np.full((2, 8 * CONTEXTS), 1 / CONTEXTS))

    @classmethod
    def counted(cls, counts: list[tuple[int, np.ndarray, np.ndarray]]) -> ContextMixer:
        """The model of the shards' keys and counts, with equal weights."""
        tables = {shard: shard_table(keys[found > 0], found[found > 0]) for shard, keys, found in counts}
        mixer = cls.of_sizes({shard: (np.count_nonzero(slots), len(slots), len(cells)) for shard, (slots, cells) in tables.items()})
        for shard, table in tables.items():
            mixer.put(shard, *table)
        return mixer

    @classmethod
    def unpacked(cls, shards: list[PackedShard], weights: np.ndarray | None = None) -> ContextMixer:
        """The model of packed shards, with equal weights unless some are given.

        The list is emptied on the way, so that a shard isn't kept in both forms.
        """
        mixer = cls.of_sizes({shard: sizes for shard, sizes, _, _ in shards})
        while shards:
            mixer.put_packed(shards.pop())
        if weights is not None:
            mixer.weights = weights
        return mixer

    def put_packed(self, packed: PackedShard) -> None:
        shard, (_, slots, cells), packed_slots, packed_cells = packed
        self.put(shard, np.frombuffer(pa.decompress(packed_slots, slots * 8, "zstd"), "<u8"),
                 np.frombuffer(pa.decompress(packed_cells, cells * 16, "zstd"), np.int8).reshape(-1, 16))

    def put(self, shard: int, slots: np.ndarray, cells: np.ndarray) -> None:
        _, slot, cell = self.shards[:, shard].tolist()
        self.slots[slot:slot + len(slots)] = slots
        self.cells[cell:cell + len(cells)] = cells

    def places(self, k: int, hashes: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the cells of the high and the low half-byte lie for each context."""
        shard = (hashes >> np.uint64(56)).view(np.int64) + k * SHARDS
        size, slot, cell = (column.take(shard) for column in self.shards)
        slot += slot_places(hashes, size)
        slot = slot.view(np.int64)
        found = self.slots.take(slot)
        check = check_values(hashes)
        others = np.flatnonzero((found >> np.uint64(48) != check) & (found != 0))
        while len(others):  # the next eight slots at once; beyond the last slot, which is empty, it is read again
            there = self.slots.take(slot.take(others)[:, None] + _AHEAD, mode="clip")
            ends = (there >> np.uint64(48) == check.take(others)[:, None]) | (there == 0)
            ends = ends.view("<u8")[:, 0]
            before = np.bitwise_count(ends - np.uint64(1) & ~ends) >> 3  # the first end, or all eight
            slot[others] += np.minimum(before + 1, 8)
            found[others] = self.slots.take(slot.take(others), mode="clip")
            others = others[ends == 0]
        cell += found & _HALF
        cell *= found != 0
        met = found >> np.uint64(32)
        below = cell + np.uint64(1)
        below += np.bitwise_count(met & _SMALLER.take(high))
        below *= met >> high & np.uint64(1)
        return cell.view(np.int64), below.view(np.int64)

    def inputs(self, data: np.ndarray, at: np.ndarray, words: np.ndarray | None = None) -> np.ndarray:
        """Log-odds (bytes x contexts * 8) of the bits of the bytes at positions ``at``: positive ones speak for them."""
        words = word_bits(data) if words is None else words
        return self.window_inputs(last_bytes(data, at), words[at - 1], data[at].astype(np.int64))

    def window_inputs(self, lasts: np.ndarray, words: np.ndarray, values: np.ndarray) -> np.ndarray:
        """`inputs` for the bytes ``values`` after the bytes ``lasts``."""
        cells = self.cells.view("<c16").ravel()  # all 16 of a slot are fetched together
        odds = np.empty((len(values), CONTEXTS), "<u8")
        for start in range(0, len(values), BLOCK):  # small enough for the processor's cache
            here, part = slice(start, start + BLOCK), odds[start:start + BLOCK]
            value = values[here]
            shifts = _SHIFTS.take(value, axis=2)
            high = (value >> 4).view(np.uint64)
            for k, hashes in enumerate(hashed_contexts(lasts[here], words[here])):
                path = np.zeros(len(value), np.uint64)
                for half, place in enumerate(self.places(k, hashes, high)):
                    first, second = cells.take(place).view("<u8").reshape(-1, 2).T
                    bits = first >> np.uint64(8), first >> shifts[half, 0], first >> shifts[half, 1], second >> shifts[half, 2]
                    for bit, cell in enumerate(bits):
                        cell &= _BYTE
                        cell <<= np.uint64(32 * half + 8 * bit)
                        path |= cell
                part[:, k] = path
            signed, turned = part.view(np.int8).reshape(-1, CONTEXTS, 8), _TURNED.take(value, axis=0)[:, None]
            signed ^= turned
            signed -= turned
        return odds.view(np.int8).reshape(len(values), CONTEXTS * 8)

    def fitting_sums(self, texts: list[bytes]) -> np.ndarray:
        """What `fit_to` needs of texts that the cells weren't counted on (2 x 8 bits x contexts x contexts + 1).

        Sums of different texts add up.  They are those of a Newton step from the
        present weights: the curvature of the texts' probability, and where it leads.
        """
        counts = FollowerCounts()
        counts.add(texts)
        return sum((self.summed(self.window_inputs(*keyed_windows(shard, keys)), times) for shard, keys, times in counts.windows()), NO_SUMS)

    def summed(self, inputs: np.ndarray, times: np.ndarray) -> np.ndarray:
        """`fitting_sums` of bytes with these inputs, each met so many times."""
        sums, times = NO_SUMS.copy(), times.astype(np.float32)
        for start in range(0, len(inputs), BLOCK):
            odds = inputs[start:start + BLOCK].reshape(-1, CONTEXTS, 8)
            x = np.ascontiguousarray(odds.transpose(2, 1, 0), np.float32)
            x /= np.float32(SCALE)
            known = x[:, -1] != 0
            weights = self.weights.reshape(2, CONTEXTS, 8).transpose(0, 2, 1)[:, :, None].astype(np.float32)
            total = np.where(known, *((weights[gate] @ x)[:, 0] for gate in (1, 0)))
            missed = 1 / (1 + np.exp(np.clip(total, -20, 20)))
            bend = missed * (1 - missed)
            sides = np.stack([bend, missed + bend * total]) * times[start:start + BLOCK]
            for gate, part in enumerate((sides * ~known, sides * known)):
                sums[gate, :, :, :CONTEXTS] += (x * part[0][:, None]) @ x.transpose(0, 2, 1)
                sums[gate, :, :, CONTEXTS] += (x @ part[1][:, :, None])[:, :, 0]
        return sums

    def fit_to(self, sums: np.ndarray) -> None:
        """Set the weights to where a Newton step over all summed texts leads; without texts they are equal."""
        own = 0.1 * np.eye(CONTEXTS)
        solved = np.linalg.solve(sums[..., :CONTEXTS] + own, sums[..., CONTEXTS:] + 0.1 / CONTEXTS)
        self.weights = solved[..., 0].transpose(0, 2, 1).reshape(2, CONTEXTS * 8)

    def gated(self, odds: np.ndarray) -> np.ndarray:
        """The gated sum of the inputs for each bit (bytes x 8), as log-odds against it."""
        sums = np.zeros((CONTEXTS * 8, 2, 8), np.float32)
        for bit in range(8):
            sums[bit::8, :, bit] = -self.weights[:, bit::8].T / SCALE
        both = odds.astype(np.float32) @ sums.reshape(-1, 16)
        return np.where(odds[:, -8:] != 0, both[:, 8:], both[:, :8])

    def mixed(self, odds: np.ndarray) -> np.ndarray:
        """The gated sum and the word's own prediction for each bit (bytes x 16), as log-odds against it."""
        return np.concatenate([self.gated(odds), odds[:, -8:] / np.float32(-SCALE)], axis=1)

    def predictions(self, data: np.ndarray, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """`gated` for the bytes at the positions ``at``, and the word's inputs for them (both bytes x 8).

        They depend on the byte and on the last five to eight before it.  Those met
        lately are kept, as most of them come again soon.
        """
        if self.kept is None:
            self.kept = np.zeros(1 << KEPT_BITS, np.uint64), np.zeros((1 << KEPT_BITS, 8), np.float32), np.zeros(1 << KEPT_BITS, np.uint64)
        keys, sums, own = self.kept
        last, words, values = last_bytes(data, at), words.take(at - 1), data.take(at)
        window, order = predicting_windows(last, words, values)
        place = (window >> np.uint64(64 - KEPT_BITS)).view(np.int64)
        new = np.flatnonzero(keys.take(place) != window)
        result = sums.take(place, axis=0), own.take(place)
        if len(new):
            new = new[np.argsort(order.take(new))]  # neighbours share contexts, which the processor's cache then holds
            window = window.take(new)
            first = np.append(True, window[1:] != window[:-1])
            which, different = np.cumsum(first) - 1, new[first]
            odds = self.window_inputs(last.take(different), words.take(different), values.take(different).astype(np.int64))
            found = self.gated(odds), odds.view(np.uint64)[:, -1]
            window, place = window[first], place.take(different)
            keys[place] = window
            kept = np.flatnonzero(keys.take(place) == window)  # the others had their place taken
            for all_kept, part, values in zip((sums, own), result, found):
                part[new] = values.take(which, axis=0)
                all_kept[place[kept]] = values[kept]
        return result[0], result[1].view(np.int8).reshape(-1, 8)

    def log2_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """log2 of the probability of each text with its end."""
        result = np.zeros(len(texts))
        # Texts of about the same length run side by side, as many as fit the processor's cache.
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        for start in range(0, len(order), SIDE_BY_SIDE):
            part = order[start:start + SIDE_BY_SIDE]
            result[part] = self._side_by_side([texts[i] for i in part])
        return result

    def _side_by_side(self, texts: list[bytes]) -> np.ndarray:
        """`log2_probabilities` of texts from the longest to the shortest, `STRIDE` bytes of each in a step."""
        data, starts = flat_texts(texts)
        words = word_bits(data)
        sizes = np.array([len(t) + 1 for t in texts])
        running = np.searchsorted(sizes // -STRIDE, -np.arange(-(-sizes[0] // STRIDE)), side="left")
        ends = np.cumsum(running)
        own = np.zeros((2, len(texts), 1), np.float32)
        own[0] = 1
        total, step = np.zeros(len(texts)), 0
        while step < len(running):
            stop = max(step + 1, int(np.searchsorted(ends, ends[step] + MIXED_BYTES // STRIDE)))
            live = running[step:stop]
            text = np.arange(live.sum()) - np.repeat(np.cumsum(live) - live, live)
            place = (np.repeat(np.arange(step, stop), live) * STRIDE)[:, None] + np.arange(STRIDE)
            last = sizes[text, None] - 1
            beyond = np.flatnonzero(place > last)
            against = self.predictions(data, words, (np.minimum(place, last) + starts[text, None]).ravel())
            for part in against:
                part[beyond] = 0  # nothing is predicted after the end
            at = 0
            for count in live.tolist():
                total[:count] -= refined(*(part[at:at + count * STRIDE].reshape(count, -1) for part in against), own[:, :count])
                at += count * STRIDE
            total += 8 * np.bincount(text[beyond // STRIDE], minlength=len(texts))
            step = stop
        return total


def refined(sums: np.ndarray, word: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The information in bits of some bytes of each text, refining the texts' weights ``own`` after them.

    ``sums`` holds the gated sums for all bits of these bytes (texts x bits) as log-odds
    against the bits, ``word`` the word's inputs for them.
    """
    word, scale, rate = word.astype(np.float32), np.float32(-1 / SCALE), np.float32(RATE)
    inverse, more = sums * own[0], word * (own[1] * scale)
    inverse += more
    np.minimum(inverse, np.float32(16), out=inverse)
    np.maximum(inverse, np.float32(-16), out=inverse)
    np.exp(inverse, out=inverse)
    inverse += 1  # one over the probability
    bits = inverse
    for _ in range(2):  # four factors have one logarithm
        half = bits.shape[1] // 2
        bits = bits[:, :half] * bits[:, half:]
    np.divide(-rate, inverse, out=inverse)
    inverse += rate
    own[0, :, 0] -= np.vecdot(sums, inverse)
    own[1, :, 0] -= np.vecdot(word, inverse) * scale
    return np.log2(bits).sum(axis=1, dtype=float)
