"""Packing tokenised documents into training sequences of equal capacity and similar cost.

Each task packs its own documents in windows, so nothing is shuffled and no task
holds more than one window.  Pieces that fill a sequence stand alone.  The others
are taken from the longest down, and each goes to the sequence with the lowest
attention cost (linear plus quadratic in the piece's length) that still has room.
What fits nowhere is cut over the free places, which fills every sequence of a
window; the rest waits for the next window.  The last tokens of a task go to
sequences with lengths that are powers of two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.texts import text_slices, whole_text
from sparkfold.llm.word_tokens import WordTokenizer, WordVocabulary

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, "
                "sequence_id bigint, offset bigint, sequence_cost double")
# Sequences of one packing window.
WINDOW_SEQUENCES = 256


def attention_cost(length, width: int):
    """Relative cost of a piece: its tokens, plus their attention among each other.

    ``width`` is the length at which both parts weigh the same.
    """
    return length + length * length / width


class Packer:
    """Places pieces (row number, start, length) in sequences; see the module's description."""

    def __init__(self, capacity: int, first_id: int, width: int):
        self.capacity, self.next_id, self.width = capacity, first_id, width
        self.waiting: list[tuple[int, int, int]] = []
        self.waiting_tokens = 0

    def add(self, row: int, tokens: int) -> list[tuple]:
        """Take in a document; returns the pieces that fill whole sequences."""
        whole = tokens // self.capacity
        placed = [(row, k * self.capacity, self.capacity, self.next_id + k, 0, self._cost(self.capacity))
                  for k in range(whole)]
        self.next_id += whole
        if rest := tokens - whole * self.capacity:
            self.waiting.append((row, whole * self.capacity, rest))
            self.waiting_tokens += rest
        return placed

    def _cost(self, length: int) -> float:
        return float(attention_cost(length, self.width))

    def pack(self) -> list[tuple]:
        """Fill as many whole sequences as the waiting pieces allow; the rest keeps waiting."""
        count = self.waiting_tokens // self.capacity
        if not count:
            return []
        free = np.full(count, self.capacity)
        cost = np.zeros(count)
        placed, rest = [], []

        def put(at: int, row: int, start: int, length: int) -> None:
            placed.append((row, start, length, at, self.capacity - int(free[at])))
            free[at] -= length
            cost[at] += attention_cost(length, self.width)

        for row, start, length in sorted(self.waiting, key=lambda p: (-p[2], p[0], p[1])):
            at = int(np.argmin(np.where(free >= length, cost, np.inf)))
            if free[at] >= length:
                put(at, row, start, length)
            else:
                rest.append((row, start, length))
        left = []
        for row, start, length in rest:
            while length and free.any():
                at = int(np.argmin(np.where(free > 0, cost, np.inf)))
                part = min(length, int(free[at]))
                put(at, row, start, part)
                start, length = start + part, length - part
            if length:
                left.append((row, start, length))
        base, self.next_id = self.next_id, self.next_id + count
        self.waiting, self.waiting_tokens = left, sum(p[2] for p in left)
        return [(row, start, length, base + at, offset, float(cost[at])) for row, start, length, at, offset in placed]

    def close(self) -> list[tuple]:
        """Place what still waits in sequences whose lengths are powers of two."""
        placed = self.pack()
        capacity = self.capacity
        while self.waiting_tokens:
            self.capacity = 1 << (self.waiting_tokens.bit_length() - 1)
            pieces, self.waiting, self.waiting_tokens = self.waiting, [], 0
            for row, start, length in pieces:
                placed += [(r, s + start, n, *more) for r, s, n, *more in self.add(row, length)]
                if self.waiting and self.waiting[-1][0] == row and length % self.capacity:
                    r, s, n = self.waiting.pop()
                    self.waiting.append((r, s + start, n))
            placed += self.pack()
        self.capacity = capacity
        return placed


def pack_documents(docs: DataFrame, tokenizer: bytes, *, capacity: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and pack all tokens.

    One row per piece: the document, the piece's start and length in its tokens,
    the ids (little-endian uint32), the document's tokens, the sequence, the
    piece's offset there, and the sequence's estimated cost.  Null and empty
    texts consist of the end id alone; repeated rows are packed as often as they
    occur; other columns of ``docs`` are not read.  ``capacity`` must be a power
    of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    vocabulary = WordVocabulary(tokenizer)
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(vocabulary)
        # Ids of different tasks never meet: a task numbers its sequences from its own base.
        packer = Packer(capacity, TaskContext.get().partitionId() << 40, capacity)
        held: dict[int, tuple[int | None, bytes]] = {}
        row = 0

        def rows(placed: list[tuple]) -> pa.RecordBatch:
            columns = [[held[r][0] for r, *_ in placed], [p[1] for p in placed], [p[2] for p in placed],
                       [held[r][1][4 * s:4 * (s + n)] for r, s, n, *_ in placed],
                       [len(held[r][1]) // 4 for r, *_ in placed], *([p[k] for p in placed] for k in (3, 4, 5))]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)],
                                   names=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])

        for batch in batches:
            ids, at = batch.column(0).to_pylist(), 0
            for texts in text_slices(batch.column(1)):
                placed = []
                for data in encoder.encode(texts):
                    held[row] = (ids[at], data + end)
                    placed += packer.add(row, len(data) // 4 + 1)
                    row, at = row + 1, at + 1
                if packer.waiting_tokens >= WINDOW_SEQUENCES * capacity:
                    placed += packer.pack()
                if placed:
                    yield rows(placed)
                waiting = {r for r, *_ in packer.waiting}
                held = {r: held[r] for r in waiting}
        if placed := packer.close():
            yield rows(placed)

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), whole_text(text_col).alias("text")) \
        .mapInArrow(pack, PIECE_SCHEMA)
