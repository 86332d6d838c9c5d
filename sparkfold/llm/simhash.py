"""SimHash near-duplicates: 64-bit fingerprints joined through binary tries.

Two fingerprints within ``k`` bits agree fully in one of ``k + 1`` equal blocks of
bits.  Every fingerprint therefore enters ``k + 1`` tries, each keyed on the bits
rotated so that another block comes first, and only subtries below a whole first
block are joined with themselves.  The join goes down pairs of nodes together,
adds up the bits in which they differ and drops a pair beyond ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sparkfold.llm.components import connected_components, join_roots
from sparkfold.llm.texts import text_slices
from sparkfold.session import materialize

SEED = 42
# Fingerprints of a subtrie that one task joins with as many others.
SUBTRIE_BLOCK = 4096
# Node pairs followed at once inside a task.
PAIRS_AT_ONCE = 1 << 20


def text_hashes(text: str, width: int) -> list[int]:
    """XXH64 of every shingle of ``width`` words; A-Z in lower case, words split at ASCII white space."""
    words = text.encode().lower().split()
    shingles = zip(*[words[k:] for k in range(width)]) if len(words) > width else [words] if words else []
    digest, join = xxhash.xxh64_intdigest, b" ".join
    return [digest(join(s), SEED) for s in shingles]


def majority_bits(hashes: list[list[int]]) -> np.ndarray:
    """The fingerprint of each list of hashes: bits set in over half of them; 0 for an empty list."""
    counts = np.array([len(h) for h in hashes])
    out = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        flat = np.array([x for h in hashes for x in h], np.uint64).astype(">u8")
        starts = (np.cumsum(counts) - counts)[full]
        for at, (a, b) in enumerate(zip(starts, np.append(starts[1:], len(flat)))):
            bits = np.unpackbits(flat[a:b].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
            out[full[at]] = np.packbits(bits * 2 > b - a).view(">u8")[0]
    return out


def simhash(text: Column | str, width: int = 3) -> Column:
    """The fingerprint (bigint, the unsigned bits) of each whole text; null reads as empty, which gives 0."""
    @arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [majority_bits([text_hashes(t, width) for t in texts]) for texts in text_slices(batch)]
            yield pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return fingerprint(text)


def trie_links(prints: np.ndarray, group: np.ndarray, first_bit: int, max_bits: int) -> np.ndarray:
    """Roots that unite all fingerprints of a group within ``max_bits`` bits.

    ``prints`` (uint64) is sorted within each run of equal ``group``; the first
    ``first_bit`` bits agree inside a group.
    """
    root = np.arange(len(prints))
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    stops = np.append(starts[1:], len(prints))
    shared = stops - starts > 1
    # Node pairs: the ranges of both nodes and the bits in which they differ so far.
    stack = [(first_bit, np.stack([starts, stops, starts, stops, np.zeros_like(starts)])[:, shared])]
    ones: dict[int, np.ndarray] = {}
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a0, a2, b0, b2, errors = pairs
        single = (a2 - a0 == 1) & (b2 - b0 == 1)
        left, right = a0[single], b0[single]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        root = join_roots(root, left[near], right[near])
        a0, a2, b0, b2, errors = pairs[:, ~single]
        if bit == 64 or not len(a0):
            continue
        if bit not in ones:
            ones[bit] = np.append(0, np.cumsum((prints >> np.uint64(63 - bit)) & np.uint64(1), dtype=np.int64))
        a1, b1 = a2 - (ones[bit][a2] - ones[bit][a0]), b2 - (ones[bit][b2] - ones[bit][b0])
        itself = a0 == b0
        below = np.concatenate([np.stack([a0, a1, b0, b1, errors]), np.stack([a1, a2, b1, b2, errors]),
                                np.stack([a0, a1, b1, b2, errors + 1]),
                                np.stack([a1, a2, b0, b1, errors + 1])[:, ~itself]], axis=1)
        alone = (below[0] == below[2]) & (below[1] - below[0] == 1)
        stack.append((bit + 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits) & ~alone]))
    return root


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``max_bits``.

    ``prints`` holds distinct ``fingerprint`` values with an ``item`` each.  A
    subtrie with more than `SUBTRIE_BLOCK` fingerprints is dealt out as pairs of
    blocks, so that no task grows with it.  Each task returns one edge at most for
    a fingerprint.
    """
    depth = 64 // (max_bits + 1)
    rotated = [F.struct(F.lit(t).alias("trie"), F.shiftleft("fingerprint", t * depth).bitwiseOR(
        F.shiftrightunsigned("fingerprint", 64 - t * depth)).alias("bits")) for t in range(max_bits + 1)]
    rows = prints.select("item", F.explode(F.array(*rotated)).alias("r")).select("item", "r.trie", "r.bits") \
        .withColumn("node", F.shiftrightunsigned("bits", 64 - depth))
    crowded = rows.groupBy("trie", "node").count().where(F.col("count") > SUBTRIE_BLOCK) \
        .select("trie", "node", F.ceil(F.col("count") / SUBTRIE_BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("bits"), F.coalesce("blocks", F.lit(1)))
    key = ["trie", "node", "low", "high"]
    dealt = rows.join(crowded, ["trie", "node"], "left").withColumn("block", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))) \
        .select("trie", "node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "bits", "item").repartition(*key).sortWithinPartitions(*key, "bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(columns: np.ndarray) -> pa.RecordBatch:
            group = np.append(0, np.cumsum((columns[:4, 1:] != columns[:4, :-1]).any(axis=0)))
            root = trie_links(columns[4].view(np.uint64), group, depth, max_bits)
            moved = np.flatnonzero(root != np.arange(len(root)))
            return pa.record_batch([pa.array(columns[5][moved]), pa.array(columns[5][root[moved]])], names=["a", "b"])

        held = np.zeros((6, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64)
                                                   for c in batch.columns])], axis=1)
            # The last group may go on in the next batch.
            whole = np.flatnonzero((held[:4] != held[:4, -1:]).any(axis=0)) if held.shape[1] else []
            if len(whole):
                yield edges(np.ascontiguousarray(held[:, :whole[-1] + 1]))
                held = held[:, whole[-1] + 1:]
        if held.shape[1]:
            yield edges(np.ascontiguousarray(held))

    return dealt.mapInArrow(link, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, *, width: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    ``fingerprint`` is the bigint with the unsigned bits; ``component_id`` is the
    smallest doc_id reachable over links of at most ``max_bits`` bits.  Texts with
    no words have fingerprint 0 and link like any other.  Rows without a doc_id
    get the component of their fingerprint, null if no row with it has an id.
    """
    coded = materialize(docs.select(F.col("doc_id").cast("bigint"), simhash("text", width).alias("fingerprint")), "simhash")
    prints = materialize(coded.groupBy("fingerprint").agg(F.min("doc_id").alias("item")), "simhash-distinct")
    roots = connected_components(near_links(prints.where("item is not null"), max_bits))
    named = prints.join(roots, prints["item"] == roots["node"], "left") \
        .select("fingerprint", F.coalesce("component", "item").alias("component_id"))
    return coded.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, *, width: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the row with the smallest doc_id stays.

    All columns are kept.  Only texts decide what is a copy: rows that share a
    doc_id but not their text are told apart by its hash.  Rows without a doc_id
    stay, as nothing names them.
    """
    named = docs.where("doc_id is not null").withColumn("_text_hash", F.xxhash64("text"))
    prints = materialize(named.select("doc_id", "_text_hash", simhash("text", width).alias("fingerprint")).groupBy("fingerprint")
                         .agg(F.min(F.struct("doc_id", "_text_hash")).alias("first")), "simhash-first")
    roots = connected_components(near_links(prints.select("fingerprint", F.col("fingerprint").alias("item")), max_bits))
    kept = prints.join(roots, prints["fingerprint"] == roots["node"], "left") \
        .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select("first.*")
    return named.join(kept, ["doc_id", "_text_hash"], "left_semi").dropDuplicates(["doc_id", "_text_hash"]).select(docs.columns) \
        .union(docs.where("doc_id is null"))
