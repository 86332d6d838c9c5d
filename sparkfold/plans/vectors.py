"""Similarity search over sparse feature vectors.

Jaccard similarity works on a vector's set: the indices whose stored value is
not 0.0.  Cosine distance works on the values.  Joins and neighbour searches
are approximate in which pairs they find (banded LSH) but exact in every
distance they report.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.vectors import (cosine_distance, jaccard_similarity, nonzero_indices,
                                         sign_agreement, sparse_dot, sparse_norm)
from sparkfold.operators import lsh
from sparkfold.operators.search import jaccard_measure, nearest_to_queries
from sparkfold.session import fresh_dir, spread
from sparkfold.sources.tables import read_table

MINHASH_COUNT = 24          # hash functions per signature
MINHASH_BAND_WIDTH = 3      # hashes per band: 8 bands
MINHASH_SEED = 0
JACCARD_THRESHOLD = 0.5     # report pairs with Jaccard distance below this
SIGNATURE_PLANES = 16       # planes for the plain sign-pattern job
COSINE_PLANES = 192         # planes for cosine search
COSINE_BAND_WIDTH = 16      # signs per band: 12 bands
PLANE_SEED = 0
COSINE_THRESHOLD = 0.1      # report pairs with cosine distance below this
NEIGHBOURS = 10
SEARCHED_QUERIES = 100


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors, spread over the cluster's cores when the file arrives as one split."""
    return spread(read_table(spark, data_dir, "feature_vectors"))


def vector_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vec_id, members): sorted indices with a non-zero value; empty sets included."""
    vectors = feature_vectors(spark, data_dir)
    members = F.array_sort(nonzero_indices(F.col("indices"), F.col("values")))
    return vectors.select("vec_id", members.alias("members"))


def _nonempty(sets: DataFrame) -> DataFrame:
    return sets.where(F.size("members") > 0)


def vector_minhash_signatures(spark: SparkSession, data_dir: str, coefficients=None,
                              rejected: str | None = None) -> DataFrame:
    """(vec_id, signature) for every vector with a non-empty set.

    Vectors with an empty set are reported: their ids are written to the
    ``rejected`` folder (a fresh one by default) and left out.
    """
    coefficients = coefficients or lsh.minhash_coefficients(MINHASH_COUNT, MINHASH_SEED)
    lsh.check_coefficients(coefficients)
    sets = vector_sets(spark, data_dir)
    sets.where(F.size("members") == 0).select("vec_id").write \
        .parquet(rejected or fresh_dir(spark, "empty-sets"))
    return _nonempty(sets).select(
        "vec_id", lsh.minhash_signature(F.col("members"), coefficients).alias("signature"))


def vector_minhash_bands(spark: SparkSession, data_dir: str, coefficients=None,
                         width: int = MINHASH_BAND_WIDTH) -> DataFrame:
    """(vec_id, band, band_key) of every vector with a non-empty set."""
    coefficients = coefficients or lsh.minhash_coefficients(MINHASH_COUNT, MINHASH_SEED)
    sets = _nonempty(vector_sets(spark, data_dir))
    signed = sets.select("vec_id",
                         lsh.minhash_signature(F.col("members"), coefficients).alias("signature"))
    return lsh.band_rows(signed, "vec_id", "signature", len(coefficients), width)


def _jaccard_distance(a: Column, b: Column) -> Column:
    return F.lit(1.0) - jaccard_similarity(a["members"], b["members"])


def signed_sets(vectors: DataFrame) -> DataFrame:
    """(vec_id, members, signature) of feature vectors, empty sets included."""
    members = F.array_sort(nonzero_indices(F.col("indices"), F.col("values")))
    coefficients = lsh.minhash_coefficients(MINHASH_COUNT, MINHASH_SEED)
    return vectors.select("vec_id", members.alias("members")) \
        .withColumn("signature", lsh.minhash_signature(F.col("members"), coefficients))


def _has_members() -> Column:
    return F.size("members") > 0


def jaccard_match(left: DataFrame, right: DataFrame | None, threshold: float = JACCARD_THRESHOLD) -> DataFrame:
    """(vec_id_a, vec_id_b, distance): vectors of ``left`` with those of ``right`` below ``threshold`` in Jaccard distance.

    Both are tables of feature vectors, which may hold the same ids.  Without
    ``right``, the vectors of ``left`` are matched with each other.
    """
    rule = lsh.SimilarityRule(["members"], "signature", MINHASH_COUNT, MINHASH_BAND_WIDTH, _jaccard_distance,
                              lambda d: d < F.lit(threshold))
    return lsh.similarity_join(signed_sets(left), None if right is None else signed_sets(right), "vec_id", rule,
                               item_filter=_has_members())


def vector_jaccard_join(spark: SparkSession, data_dir: str,
                        threshold: float = JACCARD_THRESHOLD) -> DataFrame:
    """Pairs (vec_id_a < vec_id_b) below ``threshold`` in Jaccard distance, with exact distance."""
    return jaccard_match(feature_vectors(spark, data_dir), None, threshold)


def vector_jaccard_neighbors(spark: SparkSession, data_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest non-empty sets to the one with the smallest vec_id; no rows without any."""
    return lsh.nearest(_nonempty(vector_sets(spark, data_dir)), "vec_id", _jaccard_distance,
                       ["members"], k, _has_members())


def vector_hyperplane_signatures(spark: SparkSession, data_dir: str,
                                 planes: int | np.ndarray = SIGNATURE_PLANES,
                                 seed: int = PLANE_SEED) -> DataFrame:
    """(vec_id, signs): one +1/-1 per plane for every vector.

    ``planes`` is a matrix of +1 and -1 (planes x dimension), or a number of
    planes defined by a hash of ``seed``.
    """
    signs = (lsh.hyperplane_signs("indices", "values", planes, seed) if isinstance(planes, int)
             else lsh.given_plane_signs("indices", "values", planes))
    return feature_vectors(spark, data_dir).select("vec_id", signs.alias("signs"))


def cosine_items(vectors: DataFrame) -> DataFrame:
    """(vec_id, indices, values, norm) with the values as doubles."""
    values = F.col("values").cast("array<double>")
    return vectors.select("vec_id", "indices", values.alias("values"),
                          sparse_norm(values).alias("norm"))


def _cosine(a: Column, b: Column) -> Column:
    return cosine_distance(sparse_dot(a["indices"], a["values"], b["indices"], b["values"]),
                           a["norm"], b["norm"])


def cosine_match(left: DataFrame, right: DataFrame | None, threshold: float = COSINE_THRESHOLD) -> DataFrame:
    """`jaccard_match` by cosine distance.

    Zero vectors are at distance exactly 1.0 from everything, so for thresholds
    up to 1 they can never pair and are left out before banding (otherwise they
    would all share one all-positive bucket).
    """
    if threshold > 1.0:
        raise ValueError("cosine thresholds above 1 would pair every zero vector with all others")
    signs = lsh.hyperplane_signs("indices", "values", COSINE_PLANES, PLANE_SEED)
    items = [None if v is None else cosine_items(v).withColumn("signs", signs) for v in (left, right)]
    rule = lsh.SimilarityRule(["indices", "values", "norm"], "signs", COSINE_PLANES, COSINE_BAND_WIDTH, _cosine,
                              lambda d: d < F.lit(threshold), most_differing=lsh.most_differing_signs(COSINE_PLANES, threshold))
    return lsh.similarity_join(*items, "vec_id", rule, item_filter=F.col("norm") > 0)


def vector_cosine_join(spark: SparkSession, data_dir: str,
                       threshold: float = COSINE_THRESHOLD) -> DataFrame:
    """Pairs (vec_id_a < vec_id_b) below ``threshold`` in cosine distance, with exact distance."""
    return cosine_match(feature_vectors(spark, data_dir), None, threshold)


def vector_cosine_neighbors(spark: SparkSession, data_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest vectors to the non-zero one with the smallest vec_id; no rows without any."""
    return lsh.nearest(cosine_items(feature_vectors(spark, data_dir)), "vec_id", _cosine,
                       ["indices", "values", "norm"], k, F.col("norm") > 0)


def vector_cosine_search(spark: SparkSession, data_dir: str, queries: DataFrame | None = None, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest vectors of each query by cosine distance: (query_id, rank, vec_id, distance).

    ``queries`` is any table of feature vectors; by default the `SEARCHED_QUERIES`
    vectors with the smallest vec_id among those with a non-zero value.
    """
    vectors = feature_vectors(spark, data_dir)
    if queries is None:
        queries = vectors.where(F.exists("values", lambda v: v != 0)).orderBy("vec_id").limit(SEARCHED_QUERIES)
    return nearest_to_queries(vectors, queries, "vec_id", k)


def jaccard_search(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest non-empty sets of each query by Jaccard distance; sets without a common index don't count."""
    def ones(table: DataFrame) -> DataFrame:
        members = nonzero_indices(F.col("indices"), F.col("values"))
        return table.select("vec_id", members.alias("indices")).withColumn("values", F.transform("indices", lambda i: F.lit(1.0)))

    return nearest_to_queries(ones(vectors), ones(queries), "vec_id", k, jaccard_measure)


def cosine_pair_distances(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """(vec_id_a, vec_id_b, distance) for a table of pairs, joined to their vectors by key."""
    items = cosine_items(vectors)
    content = F.struct("indices", "values", "norm")
    a = items.select(F.col("vec_id").alias("vec_id_a"), content.alias("_a"))
    b = items.select(F.col("vec_id").alias("vec_id_b"), content.alias("_b"))
    joined = pairs.select("vec_id_a", "vec_id_b").join(a, "vec_id_a").join(b, "vec_id_b")
    distance = _cosine(F.col("_a"), F.col("_b")).alias("distance")
    return joined.select("vec_id_a", "vec_id_b", distance)


def signature_agreement(pairs: DataFrame, signs: DataFrame) -> DataFrame:
    """(vec_id_a, vec_id_b, agreement) for a table of pairs and a (vec_id, signs) table."""
    a = signs.select(F.col("vec_id").alias("vec_id_a"), F.col("signs").alias("_a"))
    b = signs.select(F.col("vec_id").alias("vec_id_b"), F.col("signs").alias("_b"))
    joined = pairs.select("vec_id_a", "vec_id_b").join(a, "vec_id_a").join(b, "vec_id_b")
    return joined.select("vec_id_a", "vec_id_b",
                         sign_agreement(F.col("_a"), F.col("_b")).alias("agreement"))


# --- DuckDB statements of the same results ---------------------------------

def minhash_signatures_sql(coefficients) -> str:
    """Signatures with the hash pairs written in as literals."""
    entries = ", ".join(f"min(((1 + j) * CAST({a} AS BIGINT) + {b}) % {lsh.MINHASH_PRIME})"
                        for a, b in coefficients)
    return f"""
WITH entries AS (SELECT vec_id, unnest(indices) AS j, unnest("values") AS x FROM feature_vectors)
SELECT vec_id, [{entries}] AS signature FROM entries WHERE x <> 0 GROUP BY vec_id"""


def minhash_bands_sql(coefficients, width: int) -> str:
    """Bands of the signatures, with the hash pairs written in as literals."""
    count = lsh.band_count(len(coefficients), width)
    slices = ", ".join(f"signature[{b * width + 1}:{min(b * width + width, len(coefficients))}]"
                       for b in range(count))
    return f"""
WITH signed AS ({minhash_signatures_sql(coefficients)}),
listed AS (SELECT vec_id, [{slices}] AS bands FROM signed)
SELECT vec_id, CAST(generate_subscripts(bands, 1) - 1 AS INTEGER) AS band, unnest(bands) AS band_key
FROM listed"""


VECTOR_MINHASH_SIGNATURES_SQL = minhash_signatures_sql(
    lsh.minhash_coefficients(MINHASH_COUNT, MINHASH_SEED))
VECTOR_MINHASH_BANDS_SQL = minhash_bands_sql(
    lsh.minhash_coefficients(MINHASH_COUNT, MINHASH_SEED), MINHASH_BAND_WIDTH)
