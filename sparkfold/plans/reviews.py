"""Term weighting over hotel reviews.

Documents are distinct ``review_id``; a review whose text is NULL still counts
as a document (it raises N) but has no tokens.  Tokens follow
``sparkfold.functions.text``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.text import distinct_word_set, word_tokens
from sparkfold.functions.vectors import (cosine_distance, jaccard_similarity, sparse_dot,
                                         sparse_norm)
from sparkfold.models.sparse_descent import descent_predictions
from sparkfold.operators import lsh
from sparkfold.operators.ids import with_row_id
from sparkfold.operators.least_squares import fit_least_squares
from sparkfold.operators.moments import moments
from sparkfold.operators.ranking import top_per_group
from sparkfold.operators.regression import dot
from sparkfold.operators import tfidf as T
from sparkfold.plans.housing import holdout_split
from sparkfold.session import fresh_dir, materialize, partitions_for_rows
from sparkfold.sources.csv import read_quoted_csv, write_csv
from sparkfold.sources.tables import read_table

# Reviews put in order by one task, which holds their TF-IDF weights meanwhile.
RANGE_REVIEWS = 100_000
DOC = "review_id"
TEXT = "review"


def review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews, hash-partitioned by review_id."""
    return documents_of(read_table(spark, data_dir, "hotel_reviews"))


def documents_of(reviews: DataFrame) -> DataFrame:
    """De-duplicate by review_id.

    The de-duplication combines copies map-side before its shuffle, so a review
    id repeated in a third of all rows never reaches one task whole; term
    counting afterwards reuses the resulting partitioning.
    """
    return T.distinct_documents(reviews, DOC, TEXT)


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, position, token, n_tokens) for every token of every distinct review."""
    return T.tokens(review_documents(spark, data_dir), DOC, TEXT)


def review_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, term, occurrences, tf) before any vocabulary cut; tf sums to 1 per review."""
    return T.term_frequency(review_documents(spark, data_dir), DOC, TEXT)


def review_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, df): the number of distinct reviews containing each term."""
    return T.document_frequency(T.distinct_terms(review_documents(spark, data_dir), TEXT))


def review_vocabulary(spark: SparkSession, data_dir: str,
                      size: int = T.VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` terms with the highest document frequency, with rank, df and idf."""
    docs = materialize(review_documents(spark, data_dir), "distinct-reviews")
    return T.vocabulary(T.document_frequency(T.distinct_terms(docs, TEXT)), docs.count(), size)


def review_vocabulary_by_month(spark: SparkSession, data_dir: str,
                               size: int = T.VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` terms found in most reviews of each posting month: (month, rank, term, df)."""
    reviews = read_table(spark, data_dir, "hotel_reviews").select(
        DOC, TEXT, F.trunc(F.col("posted_at").cast("date"), "month").alias("month")).dropDuplicates([DOC])
    counts = T.document_frequency(T.distinct_terms(reviews, TEXT, "month"), "month")
    return top_per_group(counts, ["month"], [F.col("df").desc(), F.col("term").asc()], size) \
        .select("month", "rank", "term", "df")


def vocabulary_of(reviews: DataFrame, size: int = T.VOCABULARY_SIZE) -> tuple[DataFrame, list, int]:
    """The distinct reviews, their collected vocabulary and their number.

    The distinct reviews are written to the shared folder once: their count, the
    vocabulary and what is built on it all read them.
    """
    docs = materialize(documents_of(reviews), "distinct-reviews")
    n_docs = docs.count()
    vocabulary = T.vocabulary(T.document_frequency(T.distinct_terms(docs, TEXT)), n_docs, size)
    return docs, T.collect_vocabulary(vocabulary), n_docs


def weights_of(reviews: DataFrame, size: int = T.VOCABULARY_SIZE) -> tuple[DataFrame, list, int]:
    """Frequencies of the vocabulary's terms, the collected vocabulary and the number of reviews."""
    docs, terms, n_docs = vocabulary_of(reviews, size)
    return T.term_frequency(docs, DOC, TEXT, T.vocabulary_frame(reviews.sparkSession, terms)), terms, n_docs


def review_tfidf_scores(spark: SparkSession, data_dir: str,
                        size: int = T.VOCABULARY_SIZE) -> DataFrame:
    """(review_id, term, tf, idf, tfidf) for every review and vocabulary term it contains."""
    tf, terms, _ = weights_of(read_table(spark, data_dir, "hotel_reviews"), size)
    return T.tfidf_scores(tf, T.vocabulary_frame(spark, terms), DOC)


def review_tfidf_wide(spark: SparkSession, data_dir: str,
                      size: int = T.VOCABULARY_SIZE) -> tuple[DataFrame, list]:
    """The wide TF-IDF matrix of the reviews and the vocabulary it is built on."""
    return tfidf_wide_of(read_table(spark, data_dir, "hotel_reviews"), size)


def tfidf_wide_of(reviews: DataFrame, size: int = T.VOCABULARY_SIZE, parts: int | None = None) -> tuple[DataFrame, list]:
    """The wide TF-IDF matrix of a reviews frame, in ``parts`` partitions if given, and the vocabulary (rank, term, idf)."""
    docs, terms, _ = vocabulary_of(reviews, size)
    return T.tfidf_wide(docs, terms, DOC, TEXT, parts), terms


def review_tfidf_matrix(spark: SparkSession, data_dir: str, output: str | None = None,
                        size: int = T.VOCABULARY_SIZE, files: int = 1) -> DataFrame:
    """Wide TF-IDF matrix written as one CSV file (or ``files`` files); returned in long form.

    The long form is read back from the written files, so it shows exactly what
    was exported: (review_id, term_rank, term, tfidf) with 0.0 for absent terms.
    """
    wide, terms = tfidf_wide_of(read_table(spark, data_dir, "hotel_reviews"), size, files)
    return _exported_matrix(wide, terms, output or fresh_dir(spark, "tfidf-matrix"))


def _exported_matrix(wide: DataFrame, terms: list, target: str) -> DataFrame:
    write_csv(wide, target)
    exported = wide.sparkSession.read.option("header", "true").schema(wide.schema).csv(target)
    return T.tfidf_long(exported, terms, DOC)


def csv_tfidf_matrix(spark: SparkSession, source: str, output: str | None = None,
                     size: int = T.VOCABULARY_SIZE, files: int = 1) -> DataFrame:
    """TF-IDF matrix of a raw CSV export of reviews that has a ``Review`` column but no ids.

    Column types are inferred and every record is a document of its own, with a
    generated ``doc_id``.  Written and returned as in ``review_tfidf_matrix``.
    """
    records = with_row_id(read_quoted_csv(spark, source), DOC)
    wide, terms = tfidf_wide_of(records.select(DOC, F.col("Review").cast("string").alias(TEXT)), size, files)
    return _exported_matrix(wide, terms, output or fresh_dir(spark, "tfidf-matrix")) \
        .withColumnRenamed(DOC, "doc_id")


def review_rating_regression(spark: SparkSession, data_dir: str,
                             size: int = T.VOCABULARY_SIZE) -> DataFrame:
    """Error of least squares on TF-IDF weights as a predictor of ratings: (split, rows, mse).

    Fitted on the first four fifths of the rated reviews by id, and measured on
    these ('fit') and on the others ('validation').
    """
    wide, terms = review_tfidf_wide(spark, data_dir, size)
    weights = F.array(*[F.col(f"`{T.column_name(t)}`") for _, t, _ in terms])
    ratings = read_table(spark, data_dir, "hotel_reviews").select(DOC, F.col("rating").cast("double")) \
        .dropDuplicates([DOC]).where(F.col("rating").isNotNull())
    split = materialize(holdout_split(wide.select(DOC, weights.alias("weights")).join(ratings, DOC), RANGE_REVIEWS, DOC),
                        "rated-reviews")
    fit = split.where(F.col("split") == "fit")
    coefficients, intercept = ([0.0] * len(terms), 0.0) if fit.isEmpty() else fit_least_squares(fit, "weights", "rating")
    error = (F.col("rating") - dot(F.col("weights"), coefficients, intercept)) ** 2
    measured = [split.where(F.col("split") == name).agg(
        F.lit(name).alias("split"), F.count(F.lit(1)).alias("rows"), F.avg(error).alias("mse"))
        for name in ("fit", "validation")]
    return measured[0].unionByName(measured[1])


def review_rating_estimates(spark: SparkSession, data_dir: str, step: float = 0.8, updates: int = 199) -> DataFrame:
    """Ratings of all reviews, unrated ones too, estimated from all their words: (review_id, rating, prediction).

    A linear model of the TF-IDF profiles over all terms, each scaled to length 1, fitted
    to the rated reviews by gradient descent.  A review without text gets the model's
    bias.  Without any rating, all predictions are NULL.
    """
    docs = materialize(read_table(spark, data_dir, "hotel_reviews").select(DOC, TEXT, "rating").dropDuplicates([DOC]),
                       "distinct-reviews")
    counted = materialize(T.term_frequency(docs, DOC, TEXT), "review-terms")
    idf = T.document_frequency(counted).select("term", T.inverse_frequency(F.col("df"), docs.count()).alias("idf"))
    weights = materialize(counted.join(idf, "term").select(DOC, "term", (F.col("tf") * F.col("idf")).alias("_w")), "review-weights")
    # In the order of the terms, so equal texts have equal lengths to the last bit.
    squares = F.array_sort(F.collect_list(F.struct("term", (F.col("_w") ** 2).alias("s"))))
    lengths = weights.groupBy(DOC).agg(squares.alias("_s")).select(
        DOC, F.sqrt(F.aggregate("_s.s", F.lit(0.0), lambda a, b: a + b)).alias("_length"))
    entries = weights.join(lengths, DOC).where(F.col("_length") > 0) \
        .select(DOC, F.col("term").alias("feature"), (F.col("_w") / F.col("_length")).alias("value"))
    predicted = descent_predictions(docs.select(DOC, F.col("rating").alias("label")), entries, DOC, step=step, updates=updates)
    return predicted.select(DOC, F.col("label").cast(docs.schema["rating"].dataType).alias("rating"), "prediction")


def hotel_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` terms of every hotel with the largest TF-IDF weight, all its reviews taken as one document.

    (hotel_id, rank, term, occurrences, hotels, tfidf), ties by term; ``hotels`` counts
    those with the term.  The empty token counts in a document's length only.
    """
    reviews = read_table(spark, data_dir, "hotel_reviews").select(DOC, "hotel_id", TEXT).dropDuplicates([DOC])
    counted = materialize(reviews.select("hotel_id", F.explode_outer(word_tokens(TEXT)).alias("term")).groupBy("hotel_id", "term")
                          .agg(F.count("term").alias("occurrences")), "hotel-terms")
    lengths = counted.groupBy("hotel_id").agg(F.sum("occurrences").alias("_length"))
    hotels = counted.select("hotel_id").distinct().count()
    terms = counted.where(F.col("term") != "")
    spread = terms.groupBy("term").agg(F.count(F.lit(1)).alias("hotels"))
    weight = F.col("occurrences") / F.col("_length") * T.inverse_frequency(F.col("hotels"), hotels)
    weighted = terms.join(spread, "term").join(lengths, "hotel_id").withColumn("tfidf", weight)
    return top_per_group(weighted, ["hotel_id"], [F.col("tfidf").desc(), F.col("term").asc()], k) \
        .select("hotel_id", "rank", "term", "occurrences", "hotels", "tfidf")


SEARCH_PHRASES = ("great location", "noisy room near the lobby", "clean pool and beach view")


def review_search(spark: SparkSession, data_dir: str, phrases: Sequence[str] = SEARCH_PHRASES, k: int = 10) -> DataFrame:
    """The ``k`` reviews that match each phrase best: (phrase, rank, review_id, score).

    The score is the cosine of both TF-IDF profiles over all terms, rounded to six
    decimals; ties go to the smaller id.  All phrases are answered in one pass.
    """
    docs = materialize(review_documents(spark, data_dir), "distinct-reviews")
    n_docs = docs.count()
    counted = materialize(T.term_frequency(docs, DOC, TEXT), "review-terms")
    idf = T.document_frequency(counted).select("term", T.inverse_frequency(F.col("df"), n_docs).alias("idf"))
    given = spark.createDataFrame([(i, p) for i, p in enumerate(dict.fromkeys(phrases))], "id int, phrase string")
    # At most as many rows as the phrases have words.
    asked = T.term_frequency(given, "id", "phrase").join(idf, "term").select("id", "term", (F.col("tf") * F.col("idf")).alias("_q"))
    asked = materialize(asked, "phrase-terms")
    lengths = asked.groupBy("id").agg(F.sqrt(F.sum(F.col("_q") ** 2)).alias("_asked"))
    found = counted.join(F.broadcast(asked.select("term").distinct()), "term", "left_semi").select(DOC).distinct()
    weights = counted.join(found, DOC).join(idf, "term").select(DOC, "term", (F.col("tf") * F.col("idf")).alias("_w"))
    # A review's own length is the sum over all its terms; a phrase adds its product to the terms it has.
    by_term = asked.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("id", "_q"))).alias("_by_phrase"))
    matched = weights.join(F.broadcast(by_term), "term", "left")
    dots = [F.sum(F.col("_w") * F.coalesce(F.col("_by_phrase")[i], F.lit(0.0))).alias(f"_{i}") for i in range(len(set(phrases)))]
    products = matched.groupBy(DOC).agg(F.sqrt(F.sum(F.col("_w") ** 2)).alias("_length"), *dots)
    pairs = products.select(DOC, "_length", F.posexplode(F.array(*[F.col(f"_{i}") for i in range(len(dots))])).alias("id", "_dot"))
    score = F.round(F.col("_dot") / F.nullif(F.col("_length") * F.col("_asked"), F.lit(0.0)), 6)
    scored = pairs.join(F.broadcast(lengths), "id").select("id", DOC, score.alias("score")).where(F.col("score") > 0)
    return top_per_group(scored, ["id"], [F.col("score").desc(), F.col(DOC).asc()], k) \
        .join(F.broadcast(given), "id").select("phrase", "rank", DOC, "score")


def review_rating_moments_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population variance of ratings per hotel over distinct reviews.

    One hotel can hold a tenth of all reviews; the aggregate combines it map-side.
    """
    reviews = read_table(spark, data_dir, "hotel_reviews").select(DOC, "hotel_id", "rating")
    distinct = reviews.dropDuplicates([DOC])
    return moments(distinct.withColumn("rating", F.col("rating").cast("double")), "rating",
                   by=["hotel_id"]).withColumnRenamed("mean", "mean_rating") \
        .withColumnRenamed("variance", "rating_variance")


# --- near-duplicate search ------------------------------------------------

WORD_HASHES = 50            # MinHash functions over word sets
WORD_BAND_WIDTH = 5         # hashes per band: 10 bands
WORD_SEED = 0
NEAR_DUPLICATE_SIMILARITY = 0.8   # pairs with Jaccard similarity at least this
TFIDF_PLANES = 400          # random planes over the 99-term profiles
TFIDF_BAND_WIDTH = 20       # signs per band: 20 bands
TFIDF_SEED = 0
TFIDF_DISTANCE = 0.05       # pairs with cosine distance below this


def review_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, words): sorted distinct non-empty tokens; empty sets and NULL text left out."""
    return _all_word_sets(spark, data_dir).where(F.size("words") > 0)


def _all_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = review_documents(spark, data_dir)
    return docs.select(DOC, distinct_word_set(TEXT).alias("words"))


def review_near_duplicates(spark: SparkSession, data_dir: str,
                           similarity: float = NEAR_DUPLICATE_SIMILARITY,
                           hashes: int = WORD_HASHES, width: int = WORD_BAND_WIDTH) -> DataFrame:
    """Pairs of reviews whose word sets have Jaccard similarity of at least ``similarity``."""
    coefficients = lsh.minhash_coefficients(hashes, WORD_SEED)
    members = F.transform("words", lsh.member_id)
    items = _all_word_sets(spark, data_dir).withColumn(
        "signature", lsh.minhash_signature(members, coefficients))
    rule = lsh.SimilarityRule(["words"], "signature", hashes, width, lambda a, b: jaccard_similarity(a["words"], b["words"]),
                              lambda s: s >= F.lit(similarity), same=1.0)
    return lsh.similarity_join(items, None, DOC, rule, value="jaccard", item_filter=F.size("words") > 0)


def review_tfidf_vectors(spark: SparkSession, data_dir: str,
                         size: int = T.VOCABULARY_SIZE) -> DataFrame:
    """(review_id, indices, values, norm): each review's TF-IDF profile as a sparse vector.

    Index r - 1 holds the weight of the term of rank r; absent terms are zeros
    and are not stored.  A review has at most ``size`` entries, so collecting
    them per review is bounded.
    """
    tf, terms, n_docs = weights_of(read_table(spark, data_dir, "hotel_reviews"), size)
    ranks = T.vocabulary_frame(spark, terms).select("term", "term_rank", "idf")
    scored = tf.join(F.broadcast(ranks), "term").select(
        DOC, (F.col("term_rank") - 1).alias("i"), (F.col("tf") * F.col("idf")).alias("v"))
    # An explicit partition count, sized by the number of reviews, keeps the
    # signature work that follows spread out (adaptive coalescing would not).
    spread_out = scored.repartition(partitions_for_rows(spark, n_docs), DOC)
    entries = spread_out.groupBy(DOC).agg(
        F.array_sort(F.collect_list(F.struct("i", "v"))).alias("_e"))
    vectors = entries.select(DOC, F.col("_e.i").alias("indices"), F.col("_e.v").alias("values"))
    return vectors.withColumn("norm", sparse_norm(F.col("values")))


def _profile_distance(a: Column, b: Column) -> Column:
    return cosine_distance(sparse_dot(a["indices"], a["values"], b["indices"], b["values"]),
                           a["norm"], b["norm"])


def review_similar_by_tfidf(spark: SparkSession, data_dir: str,
                            threshold: float = TFIDF_DISTANCE, planes: int = TFIDF_PLANES,
                            width: int = TFIDF_BAND_WIDTH) -> DataFrame:
    """Pairs of reviews whose TF-IDF profiles are below ``threshold`` in cosine distance."""
    signs = lsh.hyperplane_signs("indices", "values", planes, TFIDF_SEED)
    items = review_tfidf_vectors(spark, data_dir).withColumn("signs", signs)
    rule = lsh.SimilarityRule(["indices", "values", "norm"], "signs", planes, width, _profile_distance,
                              lambda d: d < F.lit(threshold), most_differing=lsh.most_differing_signs(planes, threshold))
    return lsh.similarity_join(items, None, DOC, rule, item_filter=F.col("norm") > 0)


# --- DuckDB statements of the same results ---------------------------------

_TOKENS_CTE = r"""
docs AS (SELECT DISTINCT ON (review_id) review_id, review FROM hotel_reviews),
normalised AS (
    SELECT review_id,
           lower(trim(regexp_replace(regexp_replace(review, '[ \t\n\x0B\f\r]+', ' ', 'g'),
                                     '[^A-Za-z0-9_ \t\n\x0B\f\r]+', '', 'g'), ' ')) AS t
    FROM docs),
split_docs AS (SELECT review_id, string_split(t, ' ') AS l FROM normalised WHERE t IS NOT NULL),
toks AS (SELECT review_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS position,
                unnest(l) AS token, CAST(len(l) AS INTEGER) AS n_tokens FROM split_docs),
tf AS (SELECT review_id, token AS term, CAST(count(*) AS BIGINT) AS occurrences,
              count(*) / any_value(n_tokens) AS tf
       FROM toks GROUP BY review_id, token),
dfs AS (SELECT term, CAST(count(*) AS BIGINT) AS df FROM tf GROUP BY term),
vocab AS (SELECT CAST(row_number() OVER (ORDER BY df DESC, term) AS INTEGER) AS rank, term, df,
                 ln((SELECT count(*) FROM docs) / (df + 0.001)) AS idf
          FROM (SELECT * FROM dfs ORDER BY df DESC, term LIMIT 99))"""

REVIEW_RATING_MOMENTS_BY_HOTEL_SQL = """
WITH docs AS (SELECT DISTINCT ON (review_id) review_id, hotel_id, rating FROM hotel_reviews)
SELECT hotel_id, CAST(count(rating) AS BIGINT) AS n, avg(rating) AS mean_rating,
       var_pop(rating) AS rating_variance
FROM docs GROUP BY hotel_id"""

REVIEW_TOKENS_SQL = f"WITH {_TOKENS_CTE} SELECT review_id, position, token, n_tokens FROM toks"

REVIEW_TERM_FREQUENCY_SQL = f"WITH {_TOKENS_CTE} SELECT review_id, term, occurrences, tf FROM tf"

REVIEW_DOCUMENT_FREQUENCY_SQL = f"WITH {_TOKENS_CTE} SELECT term, df FROM dfs"

REVIEW_VOCABULARY_SQL = f"WITH {_TOKENS_CTE} SELECT rank, term, df, idf FROM vocab"

REVIEW_TFIDF_SCORES_SQL = f"""
WITH {_TOKENS_CTE}
SELECT tf.review_id, tf.term, tf.tf, vocab.idf, tf.tf * vocab.idf AS tfidf
FROM tf JOIN vocab ON tf.term = vocab.term"""

REVIEW_TFIDF_MATRIX_SQL = f"""
WITH {_TOKENS_CTE},
scored AS (SELECT tf.review_id, vocab.rank, tf.tf * vocab.idf AS tfidf
           FROM tf JOIN vocab ON tf.term = vocab.term),
present AS (SELECT DISTINCT review_id FROM scored)
SELECT p.review_id, v.rank AS term_rank, v.term, coalesce(s.tfidf, 0.0) AS tfidf
FROM present p JOIN vocab v ON TRUE
LEFT JOIN scored s ON s.review_id = p.review_id AND s.rank = v.rank"""

REVIEW_VOCABULARY_BY_MONTH_SQL = r"""
WITH docs AS (
    SELECT DISTINCT ON (review_id) CAST(date_trunc('month', posted_at) AS DATE) AS month,
           lower(trim(regexp_replace(regexp_replace(review, '[ \t\n\x0B\f\r]+', ' ', 'g'),
                                     '[^A-Za-z0-9_ \t\n\x0B\f\r]+', '', 'g'), ' ')) AS t
    FROM hotel_reviews),
terms AS (SELECT month, unnest(list_distinct(string_split(t, ' '))) AS term FROM docs WHERE t IS NOT NULL),
counts AS (SELECT month, term, count(*) AS df FROM terms GROUP BY month, term),
ranked AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY df DESC, term) AS INTEGER) AS rank,
                  term, df FROM counts)
SELECT * FROM ranked WHERE rank <= 99"""

HOTEL_KEYWORDS_SQL = r"""
WITH docs AS (
    SELECT DISTINCT ON (review_id) hotel_id,
           lower(trim(regexp_replace(regexp_replace(review, '[ \t\n\x0B\f\r]+', ' ', 'g'),
                                     '[^A-Za-z0-9_ \t\n\x0B\f\r]+', '', 'g'), ' ')) AS t
    FROM hotel_reviews),
counts AS (SELECT hotel_id, term, count(*) AS occurrences
           FROM (SELECT hotel_id, unnest(string_split(t, ' ')) AS term FROM docs WHERE t IS NOT NULL) GROUP BY hotel_id, term),
lengths AS (SELECT hotel_id, sum(occurrences) AS n FROM counts GROUP BY hotel_id),
spread AS (SELECT term, count(*) AS hotels FROM counts GROUP BY term),
weighted AS (SELECT hotel_id, term, occurrences, hotels,
                    occurrences / n * ln((SELECT count(DISTINCT hotel_id) FROM docs) / (hotels + 0.001)) AS tfidf
             FROM counts JOIN lengths USING (hotel_id) JOIN spread USING (term) WHERE term <> '')
SELECT * FROM (SELECT hotel_id, CAST(row_number() OVER (PARTITION BY hotel_id ORDER BY tfidf DESC, term) AS INTEGER) AS rank,
                      term, occurrences, hotels, tfidf FROM weighted) WHERE rank <= 10"""

REVIEW_SEARCH_SQL = f"""
WITH {_TOKENS_CTE},
phrases AS (SELECT unnest(['great location', 'noisy room near the lobby', 'clean pool and beach view']) AS phrase),
weights AS (SELECT review_id, tf.term, tf * ln((SELECT count(*) FROM docs) / (df + 0.001)) AS w FROM tf JOIN dfs ON tf.term = dfs.term),
asked AS (SELECT phrase, q.term, count(*) * any_value(ln((SELECT count(*) FROM docs) / (df + 0.001))) AS w
          FROM (SELECT phrase, unnest(string_split(phrase, ' ')) AS term FROM phrases) q JOIN dfs ON q.term = dfs.term GROUP BY phrase, q.term),
lengths AS (SELECT review_id, sqrt(sum(w * w)) AS n FROM weights GROUP BY review_id),
asked_lengths AS (SELECT phrase, sqrt(sum(w * w)) AS n FROM asked GROUP BY phrase),
scores AS (SELECT a.phrase, w.review_id, round(sum(a.w * w.w) / (any_value(l.n) * any_value(q.n)), 6) AS score
           FROM asked a JOIN weights w ON a.term = w.term JOIN lengths l ON l.review_id = w.review_id
           JOIN asked_lengths q ON q.phrase = a.phrase GROUP BY a.phrase, w.review_id)
SELECT * FROM (SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, review_id) AS INTEGER) AS rank,
                      review_id, score FROM scores WHERE score > 0) WHERE rank <= 10"""
