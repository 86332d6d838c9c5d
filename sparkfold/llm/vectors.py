"""Near-duplicate vectors by cosine, through product quantisation with inverted lists.

Every vector lies in the list of its nearest coarse centre and is stored with a
code of its residual, one entry of a small codebook per subspace.  A query looks
up its distance to a coded vector in a table.  Three bounds make the search
complete: a query visits every list that a vector within reach could lie in, the
table distance may exceed the reach by the coded vector's own quantisation error,
and all candidates are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.components import connected_components, join_roots
from sparkfold.session import materialize

# Vectors of a list that one task compares with as many others.
LIST_BLOCK = 4096
# Queries whose distance tables exist at once inside a task.
QUERIES_AT_ONCE = 256
_SLACK = 1e-6


@dataclass
class VectorIndex:
    """Coarse centres (lists x dimension) and residual codebooks (subspaces x entries x width)."""

    centres: np.ndarray
    codebooks: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, code and quantisation error of unit vectors."""
        home = np.argmin(_square_distances(vectors, self.centres), axis=1)
        parts = _split(vectors - self.centres[home], self.codebooks)
        code = np.stack([np.argmin(_square_distances(p, book), axis=1)
                         for p, book in zip(parts, self.codebooks)], axis=1).astype(np.uint8)
        found = np.concatenate([book[code[:, s]] for s, book in enumerate(self.codebooks)], axis=1)
        error = np.linalg.norm(np.concatenate(parts, axis=1) - found, axis=1)
        return home, code, error

    def probes(self, vectors: np.ndarray, home: np.ndarray, reach: float) -> np.ndarray:
        """Which lists (rows x lists) can hold a vector within ``reach`` of each vector.

        Such a vector is nearer to its own centre, so the query lies within
        ``reach`` of the plane halfway between both centres.
        """
        far = _square_distances(vectors, self.centres)
        between = np.sqrt(np.maximum(_square_distances(self.centres, self.centres), 0))[home]
        return far - far[np.arange(len(far)), home][:, None] <= 2 * between * (reach + _SLACK) + _SLACK


def _square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def _split(rest: np.ndarray, codebooks: np.ndarray) -> list[np.ndarray]:
    """The subspaces of residuals; the last one is filled up with zeros."""
    count, _, width = codebooks.shape
    rest = np.pad(rest, ((0, 0), (0, count * width - rest.shape[1])))
    return [rest[:, s * width:(s + 1) * width] for s in range(count)]


def _centres(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """k-means centres; empty ones stay where they were."""
    found = points[rng.permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        near = np.argmin(_square_distances(points, found), axis=1)
        sizes = np.bincount(near, minlength=len(found))
        sums = np.zeros_like(found)
        np.add.at(sums, near, points)
        found[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return found


def fit_index(sample: np.ndarray, lists: int, subspaces: int = 8, entries: int = 64) -> VectorIndex:
    """An index fitted to a sample of unit vectors."""
    rng = np.random.default_rng(0)
    centres = _centres(sample, lists, rng)
    rest = sample - centres[np.argmin(_square_distances(sample, centres), axis=1)]
    width = -(-sample.shape[1] // subspaces)
    parts = _split(rest, np.zeros((subspaces, 1, width)))
    books = [_centres(p, min(entries, len(p)), rng) for p in parts]
    return VectorIndex(centres, np.stack(books))


def unit_rows(vectors: list, dimension: int) -> np.ndarray:
    """Vectors as unit rows in double precision, filled up with zeros."""
    rows = np.zeros((len(vectors), dimension))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class ListBlock:
    """Rows of one inverted list inside a task: vectors at home there and visiting queries."""

    vectors: np.ndarray
    codes: np.ndarray
    errors: np.ndarray
    ids: np.ndarray
    home: np.ndarray


def list_links(rows: ListBlock, own: np.ndarray, asking: np.ndarray, centre: np.ndarray, codebooks: np.ndarray,
               cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs with at least ``cosine``: a row of ``asking`` and one of ``own``, at home here.

    Of two rows at home here, the smaller number asks.
    """
    reach = np.sqrt(2 - 2 * cosine)
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    for at in range(0, len(asking), QUERIES_AT_ONCE):
        query = asking[at:at + QUERIES_AT_ONCE]
        square = np.zeros((len(query), len(own)))
        for s, part in enumerate(_split(rows.vectors[query] - centre, codebooks)):
            table = np.maximum(_square_distances(part, codebooks[s]), 0)
            square += table[:, rows.codes[own, s]]
        q, x = np.nonzero(np.sqrt(square) <= reach + rows.errors[own] + _SLACK)
        q, x = query[q], own[x]
        once = ~rows.home[q] | (q < x)
        q, x = q[once], x[once]
        near = np.concatenate([np.zeros(0, bool), *[
            np.einsum("ij,ij->i", rows.vectors[q[k:k + 65536]], rows.vectors[x[k:k + 65536]]) >= cosine
            for k in range(0, len(q), 65536)]])
        left.append(q[near])
        right.append(x[near])
    return np.concatenate(left), np.concatenate(right)


def similar_vectors(vectors: DataFrame, *, cosine: float = 0.98, sample_rows: int = 20_000,
                    list_rows: int = 2_000) -> DataFrame:
    """Links between all vectors of equal label and length whose cosine is at least ``cosine``.

    ``vectors`` has vec_id, embedding (an array of numbers) and label.  One row per
    input row: vec_id, n_links (other rows linked directly, copies included),
    component_id (the smallest vec_id reachable, its own included) and kept
    (whether it is that one).  Rows whose vec_id or label is null, and vectors that
    are null, empty, zero or hold null or non-finite values, link with nothing.

    The index is fitted to about ``sample_rows`` vectors at most and has a list for
    every ``list_rows`` vectors, as far as the sample carries them; all vectors
    enter it.  Equal vectors are compared once.  A crowded list is dealt out as
    pairs of blocks, and a task returns counts and one edge a vector at most,
    never the pairs.
    """
    plain = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0))
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), plain.alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound, F.lit(False))
    # 96 bits name a vector with its label.
    keys = ["key", "key2"]
    keyed = rows.where(usable).withColumns({"key": F.xxhash64("label", "vector"), "key2": F.hash("label", "vector")})
    distinct = materialize(keyed.groupBy("label", "vector", *keys).agg(
        F.min("vec_id").alias("item"), F.count("*").alias("copies")), "vectors")
    total, dimension = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    share = min(1.0, sample_rows / total)
    sample = distinct.where(F.pmod("key", F.lit(1 << 20)) <= int(share * (1 << 20))).select("vector").toPandas()["vector"]
    sample = unit_rows(list(sample) or [distinct.first()["vector"]], dimension)
    index = fit_index(sample, max(1, min(total // list_rows, len(sample) // 16)))
    reach = float(np.sqrt(2 - 2 * cosine))

    def place(batches):
        for batch in batches:
            for part in (batch.slice(k, 2048) for k in range(0, batch.num_rows, 2048)):
                vectors = unit_rows(part.column("vector").to_pylist(), dimension)
                home, code, error = index.encode(vectors)
                visits = index.probes(vectors, home, reach)
                # A pair in two lists is found from the list with the smaller number.
                visits &= np.arange(visits.shape[1]) >= home[:, None]
                row, at = np.nonzero(visits)
                take = part.select(["label", "size", *keys, "item", "copies"]).take(pa.array(row))
                yield pa.record_batch(
                    [*take.columns, pa.array(at), pa.array(at == home[row]), pa.array([vectors[r].tobytes() for r in row], pa.binary()),
                     pa.array([code[r].tobytes() for r in row], pa.binary()), pa.array(error[row])],
                    names=[*take.schema.names, "list", "home", "unit", "code", "error"])

    placed = materialize(distinct.withColumn("size", F.size("vector")).mapInArrow(
        place, "label string, size int, key bigint, key2 int, item bigint, copies bigint, list bigint, home boolean, "
               "unit binary, code binary, error double"), "vector-lists")
    group = ["label", "size", "list"]
    crowded = placed.groupBy(*group).count().where(F.col("count") > LIST_BLOCK) \
        .select(*group, F.ceil(F.col("count") / LIST_BLOCK).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = placed.join(crowded, group, "left").withColumn("block", F.pmod(F.xxhash64("key", "key2"), blocks)) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def link(table: pa.Table) -> pa.Table:
        size = table.num_rows
        block = table.column("block").to_numpy()
        matrix = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind).reshape(size, -1)
        rows = ListBlock(matrix("unit", np.float64), matrix("code", np.uint8), table.column("error").to_numpy(),
                         table.column("item").to_numpy(), table.column("home").to_numpy(zero_copy_only=False))
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        sides = [(low, high)] if low == high else [(low, high), (high, low)]
        found = [list_links(rows, np.flatnonzero((block == own) & rows.home), np.flatnonzero(block == asking),
                            index.centres[table.column("list")[0].as_py()], index.codebooks, cosine) for own, asking in sides]
        q, x = (np.concatenate(side) for side in zip(*found))
        copies = table.column("copies").to_numpy()
        links = np.bincount(q, copies[x], size) + np.bincount(x, copies[q], size)
        root = join_roots(np.arange(size), q, x)
        hit = np.flatnonzero(links)
        return pa.table({"key": table.column("key").take(hit), "key2": table.column("key2").take(hit), "links": links[hit].astype(np.int64),
                         "a": rows.ids[hit], "b": rows.ids[root[hit]]})

    found = materialize(dealt.groupBy(*group, "low", "high").applyInArrow(
        link, "key bigint, key2 int, links bigint, a bigint, b bigint"), "vector-links")
    roots = connected_components(found.select("a", "b"))
    counts = found.groupBy(*keys).agg(F.sum("links").alias("links"))
    named = distinct.select(*keys, "item", "copies").join(counts, keys, "left").join(roots, F.col("item") == F.col("node"), "left") \
        .select(*keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "item").alias("component_id"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return keyed.join(named, keys).select("vec_id", "n_links", "component_id").union(alone) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
