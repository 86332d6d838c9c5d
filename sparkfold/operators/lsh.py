"""Locality-sensitive hashing: MinHash for Jaccard, random hyperplanes for cosine.

Both families produce a signature per item; consecutive signature entries are
grouped into bands, and two items become candidates when some band is equal.
Candidates are verified with the exact distance, so every reported pair is a
true pair; pairs can only be missed, never invented.

Scale measures
--------------
* Signatures are computed row by row, with no shuffle: MinHash as JVM array
  expressions (exact integer arithmetic), hyperplane signs as numpy on Arrow
  batches (a matrix of plane entries per batch instead of planes x entries
  interpreted lambda calls).
* Every bucket keeps all its items; large ones are dealt to the tasks as pairs of
  blocks.
* Items with identical content, told by a digest, are collapsed to one
  representative before banding.  Without that, k exact copies would fill a bucket
  with k² candidate pairs; with it, copies cost no candidate, and their pairs
  (which belong in the result) are produced from the groups.
* Only ids and hashes enter the candidate join; contents are fetched for the
  distinct candidate pairs afterwards.
* Hash parameters are derived from a digest of (seed, index), so signatures do
  not depend on partitioning or on the machine.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from sparkfold.operators.ranking import top_k_ranked
from sparkfold.session import materialize, shuffle_partitions

# The numpy kernels below run in Python workers.  Shipping this module by value means
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The MinHash modulus: a prime just below 2**31.
MINHASH_PRIME = 2038074743


def _digest_int(*parts) -> int:
    data = ":".join(str(p) for p in parts).encode()
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "big")


def minhash_coefficients(count: int, seed: int = 0) -> list[tuple[int, int]]:
    """``count`` pairs (a, b) with 1 <= a <= P-1 and 0 <= b <= P-2, derived from ``seed``."""
    if count is None or count < 1:
        raise ValueError("the number of hash functions must be given and at least 1")
    return [(1 + _digest_int(seed, i, "a") % (MINHASH_PRIME - 1),
             _digest_int(seed, i, "b") % (MINHASH_PRIME - 1)) for i in range(count)]


def check_coefficients(coefficients: Sequence[tuple[int, int]]) -> None:
    """Raise ``ValueError`` unless every pair satisfies 1 <= a <= P-1 and 0 <= b <= P-2."""
    if not coefficients:
        raise ValueError("at least one hash pair is required")
    for a, b in coefficients:
        if not (1 <= a <= MINHASH_PRIME - 1) or not (0 <= b <= MINHASH_PRIME - 2):
            raise ValueError(f"hash pair ({a}, {b}) is outside 1..P-1 / 0..P-2")


def minhash_signature(members: Column, coefficients: Sequence[tuple[int, int]]) -> Column:
    """ARRAY<BIGINT>: entry i is min over members j of ((1 + j) * a_i + b_i) mod P.

    Members must be non-negative integers below P; products stay below 2**63.
    """
    check_coefficients(coefficients)

    def universal_hash(a: int, b: int):
        return lambda j: F.pmod((j.cast("long") + F.lit(1)) * F.lit(a) + F.lit(b),
                                F.lit(MINHASH_PRIME))

    # The members are bound once per row (a one-element transform acts as a let),
    # so an expensive expression behind them is not re-evaluated for every hash.
    def all_hashes(bound: Column) -> Column:
        return F.array(*[F.array_min(F.transform(bound, universal_hash(a, b)))
                         for a, b in coefficients])

    return F.element_at(F.transform(F.array(members), all_hashes), 1)


def member_id(term: Column) -> Column:
    """A set member id in [0, P-2] for a string, for MinHash over words."""
    return F.pmod(F.xxhash64(term), F.lit(MINHASH_PRIME - 1))


def band_count(signature_length: int, width: int) -> int:
    """Number of bands, ceil(m / width); the last band may be shorter."""
    if width < 1:
        raise ValueError("band width must be at least 1")
    return math.ceil(signature_length / width)


def bands(signature: Column, signature_length: int, width: int) -> Column:
    """ARRAY of bands: band b holds entries b*w .. min(b*w + w, m) - 1 (the last may be shorter)."""
    count = band_count(signature_length, width)
    return F.array(*[F.slice(signature, b * width + 1, width) for b in range(count)])


def band_rows(df: DataFrame, key: str, signature: str, signature_length: int,
              width: int) -> DataFrame:
    """(key, band, band_key) for every item and band."""
    exploded = df.select(key, F.posexplode(bands(F.col(signature), signature_length, width))
                         .alias("band", "band_key"))
    return exploded.select(key, F.col("band").cast("int").alias("band"), "band_key")


# A dot product this close to zero, relative to the sum of its absolute terms, counts as
# zero: rounding then never decides a sign, and scaling a vector never changes one.
ZERO_DOT = 1e-12


def _signs(values: pd.Series, entries: Callable[[int, int], np.ndarray], planes: int,
           rows_per_chunk: int = 512) -> pd.Series:
    """Signs of each vector; ``entries(start, stop)`` gives the plane entries (entries x planes)
    at the stored dimensions of those rows, one row after another."""
    out = []
    for start in range(0, len(values), rows_per_chunk):
        part = values.iloc[start:start + rows_per_chunk]
        lengths = np.array([0 if v is None else len(v) for v in part], dtype=np.int64)
        dots = np.zeros((len(part), planes))
        if lengths.sum() > 0:
            flat = np.concatenate([np.asarray(v, dtype=np.float64) for v in part
                                   if v is not None and len(v)])
            filled = lengths > 0
            starts = (np.cumsum(lengths) - lengths)[filled]
            terms = entries(start, start + len(part)) * flat[:, None]
            slack = ZERO_DOT * np.add.reduceat(np.abs(flat), starts)
            dots[filled] = np.add.reduceat(terms, starts, axis=0) + slack[:, None]
        out.extend(np.where(dots >= 0, 1, -1).astype(np.int32))
    return pd.Series(out)


def hyperplane_signs(indices: str, values: str, planes: int, seed: int = 0) -> Column:
    """ARRAY<INT> of ``planes`` signs: +1 when the dot product with plane i is >= 0, else -1.

    ``indices`` and ``values`` name the columns of a sparse vector.  Plane i has
    entry +1 at dimension j when bit (i mod 64) of ``xxhash64(seed, i div 64, j)``
    is set and -1 otherwise, so one hash serves 64 planes and no plane is ever
    materialised.  Spark computes the hashes; the dot products are segment sums on
    Arrow batches.  A vector with no non-zero entry gets all +1.
    """
    if planes < 1:
        raise ValueError("at least one plane is required")
    blocks = math.ceil(planes / 64)
    plane = np.arange(planes)

    @pandas_udf(T.ArrayType(T.IntegerType()))
    def signs(val: pd.Series, *hashes: pd.Series) -> pd.Series:
        def entries(start: int, stop: int) -> np.ndarray:
            flat = np.stack([np.concatenate([h for h in column.iloc[start:stop] if h is not None])
                             for column in hashes], axis=1).astype(np.int64).view(np.uint64)
            bits = (flat[:, plane // 64] >> (plane % 64).astype(np.uint64)) & np.uint64(1)
            return bits.astype(np.float64) * 2.0 - 1.0

        return _signs(val, entries, planes)

    return signs(F.col(values), *[F.transform(indices, lambda j: F.xxhash64(F.lit(seed), F.lit(b), j))
                                  for b in range(blocks)])


def given_plane_signs(indices: str, values: str, planes: np.ndarray) -> Column:
    """`hyperplane_signs` for planes given as a matrix (planes x dimension) of +1 and -1."""
    planes = np.asarray(planes, dtype=np.int8)
    if planes.ndim != 2 or not len(planes) or not (np.abs(planes) == 1).all():
        raise ValueError("planes must be a matrix of +1 and -1 with at least one row")

    @pandas_udf(T.ArrayType(T.IntegerType()))
    def signs(idx: pd.Series, val: pd.Series) -> pd.Series:
        return _signs(val, lambda start, stop: planes[:, np.concatenate(
            [i for i in idx.iloc[start:stop] if i is not None]).astype(np.int64)].T, len(planes))

    return signs(F.col(indices), F.col(values))


# Items of one bucket or copy group that are paired at once.
BLOCK_ITEMS = 4000


def blocks_of(rows: DataFrame, key: str, group: str, size: int = BLOCK_ITEMS) -> DataFrame:
    """(group, _block, _keys): the keys of each group in ascending order, at most ``size`` in a row."""
    number = F.row_number().over(Window.partitionBy(group).orderBy(key))
    return rows.select(key, group, F.floor((number - 1) / size).alias("_block")) \
        .groupBy(group, "_block").agg(F.array_sort(F.collect_list(key)).alias("_keys"))


def block_pairs(left: DataFrame, right: DataFrame | None, group: str) -> DataFrame:
    """(_a, _b) for all keys of ``left`` and ``right`` that share a group; both are `blocks_of` some rows.

    Without ``right`` the keys of ``left`` are paired with each other, _a < _b.  What
    is joined and dealt to the tasks are pairs of blocks, so however large a group
    is, a task expands a bounded number of pairs at a time.
    """
    a = left.select(group, F.col("_block").alias("_i"), F.col("_keys").alias("_as"))
    b = (left if right is None else right).select(group, F.col("_block").alias("_j"), F.col("_keys").alias("_bs"))
    if right is None:
        # Blocks are in the order of their keys; one key alone has no partner in its own block.
        cells = a.join(b, group).where((F.col("_i") < F.col("_j")) | ((F.col("_i") == F.col("_j")) & (F.size("_as") > 1))) \
            .select("_as", F.when(F.col("_i") < F.col("_j"), F.col("_bs")).alias("_bs"))  # a block's own pairs need it only once
    else:
        cells = a.join(b, group).select("_as", "_bs")
    pairs = cells.repartition(shuffle_partitions(left.sparkSession)) \
        .select(F.explode("_as").alias("_a"), F.coalesce("_bs", "_as").alias("_bs")) \
        .select("_a", F.explode("_bs").alias("_b"))
    return pairs.where(F.col("_a") < F.col("_b")) if right is None else pairs


@dataclass(frozen=True)
class SimilarityRule:
    """How items are compared: candidates share a band of ``width`` entries of their signature.

    ``content`` names the columns that the signature (of ``length`` entries) was
    computed from.  ``measure(a, b)`` gives the exact distance or similarity of two
    structs of them, ``same`` is its value for equal contents, and ``keep`` says
    which values are reported.  Of signatures of signs, at most ``most_differing`` may
    differ; other candidates are dropped where they are found, before any content is read.
    """

    content: Sequence[str]
    signature: str
    length: int
    width: int
    measure: Callable[[Column, Column], Column]
    keep: Callable[[Column], Column]
    same: float = 0.0
    most_differing: int | None = None


def most_differing_signs(planes: int, distance: float) -> int:
    """How many of the signs of two vectors below a cosine distance can differ.

    Each sign differs with a chance of their angle by 180 degrees.  About one pair in
    30,000 right at the distance has more, and nearer ones hardly ever do.
    """
    chance = math.acos(max(-1.0, 1.0 - distance)) / math.pi
    return math.ceil(planes * chance + 4 * math.sqrt(planes * chance * (1 - chance)))


def _packed_signs(signs: str, count: int) -> list[Column]:
    """The signs as bits of BIGINT columns, 64 in each."""
    pack = lambda done, sign: F.shiftleft(done, 1).bitwiseOR((sign > 0).cast("bigint"))
    return [F.aggregate(F.slice(signs, at + 1, 64), F.lit(0).cast("bigint"), pack).alias(f"s{at // 64}") for at in range(0, count, 64)]


def _represented(items: DataFrame, key: str, rule: SimilarityRule) -> DataFrame:
    """(key, _rep, _digest, _bands, _item): each item with the smallest key of those with its content.

    Contents are compared by two 64-bit hashes.  Only these, the keys, the hashes of
    the bands and packed signs are shuffled.  ``_item`` holds the key and these signs.
    """
    digest = F.struct(F.xxhash64(*rule.content).alias("x"), F.xxhash64(F.lit("second"), *rule.content).alias("y"))
    banded = F.transform(bands(F.col(rule.signature), rule.length, rule.width), lambda band, i: F.xxhash64(i, band))
    same = Window.partitionBy("_digest").orderBy(key)
    signs = [] if rule.most_differing is None else _packed_signs(rule.signature, rule.length)
    return items.select(key, digest.alias("_digest"), banded.alias("_bands"), F.struct(F.col(key).alias("key"), *signs).alias("_item")) \
        .withColumn("_rep", F.first(key).over(same))


def similarity_join(left: DataFrame, right: DataFrame | None, key: str, rule: SimilarityRule, value: str = "distance",
                    item_filter: Column | None = None) -> DataFrame:
    """Pairs (key_a, key_b) of an item of ``left`` and one of ``right`` whose exact value passes the rule.

    Both tables have one row for each key, with the content and the signature.
    Without ``right``, ``left`` is joined with itself and key_a < key_b.  Items equal
    in content are represented by one of them until the pairs are found, so copies
    fill no bucket, and every pair of them is reported.

    The items are written once to the shared folder.  ``item_filter`` (for example
    "the set is not empty") is applied to the written items, so an expensive content
    is never computed twice.
    """
    def prepared(table: DataFrame) -> tuple[DataFrame, DataFrame]:
        items = materialize(table.select(key, *rule.content, rule.signature), "lsh-items")
        items = items.where(item_filter) if item_filter is not None else items
        return items, materialize(_represented(items, key, rule), "lsh-members")

    def buckets(members: DataFrame) -> DataFrame:
        rows = members.where(F.col(key) == F.col("_rep")).select("_item", F.explode(F.array_distinct("_bands")).alias("_bucket"))
        return blocks_of(rows, "_item", "_bucket")

    def contents(items: DataFrame, members: DataFrame, side: str) -> DataFrame:
        reps = members.where(F.col(key) == F.col("_rep")).select(key, "_digest")
        return items.select(key, F.struct(*rule.content).alias("_c")).join(reps, key) \
            .select(F.col(key).alias(f"_{side}"), F.col("_c").alias(f"_c{side}"), F.col("_digest").alias(f"_d{side}"))

    items_a, members_a = prepared(left)
    items_b, members_b = (items_a, members_a) if right is None else prepared(right)
    candidates = block_pairs(buckets(members_a), None if right is None else buckets(members_b), "_bucket")
    if rule.most_differing is not None:
        differing = [F.bit_count(F.col(f"_a.s{i}").bitwiseXOR(F.col(f"_b.s{i}"))) for i in range(math.ceil(rule.length / 64))]
        candidates = candidates.where(reduce(add, differing) <= rule.most_differing)
    candidates = candidates.select(F.col("_a.key").alias("_a"), F.col("_b.key").alias("_b")).distinct()
    exact = F.when(F.col("_da") == F.col("_db"), F.lit(float(rule.same))).otherwise(rule.measure(F.col("_ca"), F.col("_cb")))
    scored = candidates.join(contents(items_a, members_a, "a"), "_a").join(contents(items_b, members_b, "b"), "_b") \
        .select("_a", "_b", exact.alias("_value")).where(rule.keep(F.col("_value")))

    # From pairs of representatives to all pairs of their copies, as pairs of blocks.
    copies_a, copies_b = (blocks_of(m, key, "_rep") for m in (members_a, members_b))
    cells = scored.join(copies_a.select(F.col("_rep").alias("_a"), F.col("_keys").alias("_as")), "_a") \
        .join(copies_b.select(F.col("_rep").alias("_b"), F.col("_keys").alias("_bs")), "_b")
    pairs = cells.select("_value", "_as", "_bs").repartition(shuffle_partitions(left.sparkSession)) \
        .select("_value", F.explode("_as").alias("_a"), "_bs").select("_value", "_a", F.explode("_bs").alias("_b"))
    if right is None:
        pairs = pairs.select("_value", F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b"))
        same = F.lit(float(rule.same)).alias("_value")
        pairs = pairs.unionByName(block_pairs(copies_a, None, "_rep").select("_a", "_b", same).where(rule.keep(F.col("_value"))))
    return pairs.select(F.col("_a").alias(f"{key}_a"), F.col("_b").alias(f"{key}_b"), F.col("_value").alias(value))


def nearest(items: DataFrame, key: str, distance: Callable[[Column, Column], Column],
            content: Sequence[str], k: int, can_ask: Column) -> DataFrame:
    """The k items closest to the query (ties by key), ranked from 1, with exact distances.

    The query is the item with the smallest key that fulfils ``can_ask``; without
    one there are no rows.  Distances to one query are a single pass over the
    items: the query's row is broadcast, and the result is an ordered limit.
    """
    named = F.col(key).isNotNull().alias("_named")
    query = items.where(can_ask).orderBy(key).limit(1).select(F.struct(*content).alias("_query"), named)
    scored = items.select(key, *content, named).join(F.broadcast(query), "_named").select(
        key, distance(F.struct(*content), F.col("_query")).alias("distance"))
    return top_k_ranked(scored, [F.col("distance").asc(), F.col(key).asc()], k) \
        .select("rank", key, "distance")
