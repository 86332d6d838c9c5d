"""Language-model scores of whole texts, learned from a training part of the corpus.

Two models score every text: smoothed word frequencies, and the context-mixing
byte model.  Both are counted, and the latter's weights fitted, over all training texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.context_mixing import (
    NO_SUMS, SHARDS, ContextMixer, FollowerCounts, PackedShard, added_up, context_counts, half_inputs, shard_table, shared_contexts)
from sparkfold.llm.texts import text_slices, whole_text
from sparkfold.session import materialize

# The most frequent tokens, looked up inside each task; the others are joined.
FREQUENT_TOKENS = 100_000
# Bytes of text whose tokens are counted before their counts are passed on.
COUNTED_BYTES = 8_000_000
TEXT_END = ""  # no word is empty
# Windows with a following byte counted in a task before their counts are passed on.
COUNTED_FOLLOWERS = 12_000_000
# Steps over about so many windows, from which the step over all of them starts, and the fewest shards they come from.
FIRST_STEPS, FIRST_WINDOWS, FIRST_SHARDS = 10, 200_000, 8
MERGED_TASKS = 64  # whose counts of one shard are added up at once
# Bytes of text scored at once; bounds the memory of a task.  The byte model takes more,
# as it works through texts of about the same length side by side.
SCORED_BYTES = 1_000_000
MIXED_BYTES = 4_000_000


def text_parts(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """The texts in consecutive parts of about ``limit`` bytes."""
    parts = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // limit
    ends = [*(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)]
    for start, end in zip([0, *ends], ends):
        if end > start:
            yield texts.slice(start, end - start)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Words between ASCII white space with A-Z in lower case; white space around a text leaves empty ones."""
    return pc.ascii_split_whitespace(pc.ascii_lower(texts))


def text_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, then the texts' ends, and by token the number of its text."""
    split = split_words(texts)
    words, owners = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(words, TEXT_END)
    return (pa.concat_arrays([words.filter(real), pa.array([TEXT_END] * len(texts), pa.string())]),
            np.append(owners.filter(real).to_numpy(), np.arange(len(texts))))


def token_counts(texts: DataFrame) -> DataFrame:
    """(token, n) over all texts; each task sums up its own tokens first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch.column(0), COUNTED_BYTES):
                words, n = pc.value_counts(pc.list_flatten(split_words(part))).flatten()
                found = pa.record_batch([words, n], names=["token", "n"])
                yield found.filter(pc.not_equal(words, TEXT_END))
                yield pa.record_batch([pa.array([TEXT_END], pa.string()), pa.array([len(part)], pa.int64())], names=["token", "n"])
        pa.default_memory_pool().release_unused()  # the worker stays for later tasks

    return texts.mapInArrow(count, "token string, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def _unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys of packed rows of one shard with their summed counts, those of the drawn texts in the second column."""
    keys = [np.frombuffer(k.as_buffer(), "<u8") for k in rows["keys"]]
    halves = np.zeros((sum(map(len, keys)), 2), np.int64)
    at = 0
    for part, counts, drawn in zip(keys, rows["counts"], rows["drawn"].to_pylist()):
        halves[at:at + len(part), int(drawn)] = np.frombuffer(pa.decompress(counts.as_buffer(), len(part) * 8, "zstd"), "<i8")
        at += len(part)
    return added_up(np.concatenate(keys), halves)


def follower_counts(texts: DataFrame) -> DataFrame:
    """How often each byte followed each window of bytes in all texts (text, drawn), packed by shards of the windows.

    Texts that are ``drawn`` are counted apart from the others.  Every task sums up its
    own counts first.  These are added up `MERGED_TASKS` at a time, in as many passes as
    the number of tasks needs, so no group grows with it.  The contexts that several
    shards share are counted in a shard of their own, the last one.
    """
    schema = "shard bigint, drawn boolean, task bigint, keys binary, counts binary"

    def packed(shard: int, drawn: bool, task: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        return pa.table({"shard": [shard], "drawn": [drawn], "task": [task], "keys": [keys.astype("<u8").tobytes()],
                         "counts": [pa.compress(counts.astype("<i8").tobytes(), "zstd", asbytes=True)]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, found = TaskContext.get().partitionId(), {False: FollowerCounts(), True: FollowerCounts()}

        def flush(drawn: bool) -> Iterator[pa.RecordBatch]:
            windows = found[drawn].windows()
            found[drawn] = FollowerCounts()
            if windows:
                for shard, keys, counts in [*windows, (SHARDS, *shared_contexts(windows))]:
                    yield from packed(shard, drawn, task, keys, counts).to_batches()

        for batch in batches:
            for drawn in found:
                for part in text_slices(batch.column(0).filter(pc.equal(batch.column(1), drawn))):
                    found[drawn].add([t.encode() for t in part])
                    if len(found[drawn]) > COUNTED_FOLLOWERS:
                        yield from flush(drawn)
        for drawn in found:
            yield from flush(drawn)

    def merge(rows: pa.Table) -> pa.Table:
        keys, halves = _unpacked(rows)
        drawn = rows["drawn"][0].as_py()
        return packed(rows["shard"][0].as_py(), drawn, rows["task"][0].as_py() // MERGED_TASKS, keys, halves[:, int(drawn)])

    counts = materialize(texts.mapInArrow(count, schema), "follower-counts")
    tasks = (counts.agg(F.max("task")).first()[0] or 0) + 1
    while tasks > MERGED_TASKS:
        counts = materialize(counts.groupBy("shard", "drawn", F.floor(F.col("task") / MERGED_TASKS)).applyInArrow(merge, schema), "follower-counts")
        tasks = -(-tasks // MERGED_TASKS)
    return counts


def first_weights(counts: DataFrame, shared: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Weights close to those that suit all windows, fitted on some shards of large counts or on all of small ones."""
    windows = (counts.agg(F.sum(F.octet_length("keys"))).first()[0] or 0) // 8
    shards = min(SHARDS, max(FIRST_SHARDS, SHARDS * FIRST_WINDOWS // max(windows, 1)))

    def some(rows: pa.Table) -> pa.Table:
        inputs, times = half_inputs(rows["shard"][0].as_py(), *_unpacked(rows), shared)
        step = len(times) * shards // FIRST_WINDOWS + 1
        return pa.table({"shard": rows["shard"][:1], "inputs": [inputs[::step].tobytes()], "times": [times[::step].astype("<i8").tobytes()]})

    rows = counts.where(F.col("shard") < shards).groupBy("shard").applyInArrow(some, "shard bigint, inputs binary, times binary").collect()
    mixer = ContextMixer.of_sizes({})
    if rows:
        inputs, times = (np.frombuffer(b"".join(r[name] for r in sorted(rows)), kind) for name, kind in (("inputs", np.int8), ("times", "<i8")))
        for _ in range(FIRST_STEPS):
            mixer.fit_to(mixer.summed(inputs.reshape(len(times), -1), times))
    return mixer.weights


def context_tables(counts: DataFrame) -> DataFrame:
    """The packed byte model of all counts, written one shard a row, with what the shards' windows say about its weights.

    The weights are fitted on each half of the texts with the counts of the other
    half.  A shard of windows has all counts that this takes, except for the short
    contexts that shards share, which are few.
    """
    rows = counts.where(F.col("shard") == SHARDS).toArrow()
    shared = _unpacked(rows) if len(rows) else (np.zeros(0, np.uint64), np.zeros((0, 2), np.int64))

    weights = first_weights(counts, shared)

    def build(rows: pa.Table) -> pa.Table:
        window, mixer = (rows["shard"][0].as_py(), *_unpacked(rows)), ContextMixer.of_sizes({})
        mixer.weights = weights
        sums, built = mixer.summed(*half_inputs(*window, shared)).tobytes(), []
        for shard, keys, halves in context_counts(*window, shared):
            slots, cells = shard_table(keys, halves.sum(axis=1))
            built.append({"shard": shard, "contexts": int(np.count_nonzero(slots)), "n_slots": len(slots), "n_cells": len(cells),
                          "slots": pa.compress(slots.astype("<u8"), "zstd", asbytes=True), "cells": pa.compress(cells, "zstd", asbytes=True),
                          "sums": sums})
            sums = None
        return pa.Table.from_pylist(built, pa.schema([*((name, pa.int64()) for name in ("shard", "contexts", "n_slots", "n_cells")),
                                                      *((name, pa.binary()) for name in ("slots", "cells", "sums"))]))

    return materialize(counts.where(F.col("shard") < SHARDS).groupBy("shard").applyInArrow(
        build, "shard bigint, contexts bigint, n_slots bigint, n_cells bigint, slots binary, cells binary, sums binary"), "context-tables")


def packed_shards(tables: DataFrame) -> list[PackedShard]:
    """A small model's tables, brought to the driver."""
    return [(r.shard, (r.contexts, r.n_slots, r.n_cells), bytes(r.slots), bytes(r.cells)) for r in tables.toLocalIterator()]


# Names of the table files and by shard the number of contexts, slots and cells.
SharedTables = tuple[list[str], dict[int, tuple[int, int, int]]]


def shared_tables(tables: DataFrame) -> SharedTables:
    """Let every executor fetch the table files itself."""
    files = tables.inputFiles()
    for file in files:
        tables.sparkSession.sparkContext.addFile(file)
    return ([os.path.basename(f) for f in files],
            {r.shard: (r.contexts, r.n_slots, r.n_cells) for r in tables.select("shard", "contexts", "n_slots", "n_cells").collect()})


def fetched_mixer(files: list[str], sizes: dict[int, tuple[int, int, int]]) -> ContextMixer:
    """The model of the table files that Spark copied to this executor, unpacked shard by shard."""
    pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left
    mixer = ContextMixer.of_sizes(sizes)
    for name in files:
        for row in pq.ParquetFile(SparkFiles.get(name), memory_map=True).iter_batches(1, columns=["shard", "slots", "cells"]):
            shard, slots, cells = (column[0] for column in row.columns)
            mixer.put_packed((shard.as_py(), sizes[shard.as_py()], slots.as_buffer(), cells.as_buffer()))
    return mixer


def fit_tables(texts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The packed byte model of all texts, whose tables grow with the number of different contexts, and its weights.

    The weights are fitted on all texts: on each half of the different texts with the
    counts of the other half, as for texts not seen before.
    """
    tables = context_tables(follower_counts(texts.select("text", (F.xxhash64("text") % 2 == 0).alias("drawn"))))
    sums = tables.where(F.col("sums").isNotNull()).orderBy("shard").select("sums").collect()
    mixer = ContextMixer.of_sizes({})
    mixer.fit_to(sum((np.frombuffer(r.sums).reshape(NO_SUMS.shape) for r in sums), NO_SUMS))
    return tables, mixer.weights


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every text, learned from the rows that aren't ``held_out``.

    doc_id, held_out, n_tokens (words and the end), n_known (those in training
    texts), train_tokens, base_score (log10 of the smoothed word frequencies),
    score (log10 of the byte model's probability) and bits_per_byte.  Null and
    empty texts consist of their end.  Repeated rows are scored and counted as
    often as they occur.
    """
    texts = docs.select(F.col("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), whole_text().alias("text"))
    train = texts.where(~F.col("held_out")).select("text")
    counts = materialize(token_counts(train), "token-counts")
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = dict(counts.orderBy(F.desc("n"), "token").limit(FREQUENT_TOKENS).toPandas().itertuples(index=False, name=None))
    tables, weights = fit_tables(train)
    # Plain values only, as a broadcast names classes, which workers may lack.
    shared = docs.sparkSession.sparkContext.broadcast({"tables": shared_tables(tables), "weights": weights,
                                                       "known": list(frequent), "logs": np.log10([*(n + 1 for n in frequent.values()), 1])})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value  # which a worker keeps for its later tasks
        if "mixer" not in state:
            state["mixer"] = fetched_mixer(*state["tables"])
            state["mixer"].weights = state["weights"]
        mixer, known, logs = state["mixer"], pa.array(state["known"], pa.string()), state["logs"]
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            at, log2 = 0, np.concatenate([np.zeros(0), *(mixer.log2_probabilities([t.encode() for t in part.to_pylist()])
                                                         for part in text_parts(batch.column(2), MIXED_BYTES))])
            for part in text_parts(batch.column(2), SCORED_BYTES):
                tokens, owners = text_tokens(part)
                found = pc.index_in(tokens, known).fill_null(len(known)).to_numpy()  # the last logarithm, 0, is that of rare tokens
                rare = np.flatnonzero(found == len(known))
                rare = rare[np.argsort(owners[rare], kind="stable")]
                n_tokens, n_rare = (np.bincount(which, minlength=len(part)) for which in (owners, owners[rare]))
                ids = batch.slice(at, len(part))
                yield pa.record_batch(
                    [pa.array(np.arange(row, row + len(part))), ids.column(0), ids.column(1), pa.array(n_tokens), pa.array(n_tokens - n_rare),
                     pa.array(np.bincount(owners, logs[found], len(part))),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)), pa.int32()), tokens.take(pa.array(rare))),
                     pa.array(log2[at:at + len(part)]), pc.binary_length(part).cast(pa.int64())],
                    names=["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "rare", "log2", "n_bytes"])
                row, at = row + len(part), at + len(part)

    kind = dict(docs.dtypes)["doc_id"]
    scored = materialize(texts.mapInArrow(score, f"row bigint, doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, "
                                                 "logs double, rare array<string>, log2 double, n_bytes bigint"), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("token")).join(counts, "token").groupBy("row") \
        .agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    total = float(np.log10(train_tokens + distinct + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * total).alias("base_score"),
        (F.col("log2") * float(np.log10(2))).alias("score"),
        (-F.col("log2") / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))
