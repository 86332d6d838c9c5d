"""Term frequency, document frequency, a top-k vocabulary and TF-IDF weights.

Shuffle plan for a document table keyed by ``doc``:

1. de-duplicate documents by key: one shuffle, hash-partitioned by the key;
2. document frequency per term: one aggregate whose partial step combines
   common terms map-side;
3. the vocabulary is the ordered top ``size`` terms (``TakeOrderedAndProject``)
   and is broadcast, being bounded by ``size`` rows;
4. terms are counted inside their document's row, which takes no shuffle.

The weighting is ``tf = count / tokens in the document`` and
``idf = ln(N / (df + eps))`` with ``N`` the number of documents, those with
NULL text included.  A term found in every document gets a slightly negative
idf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.functions.text import word_tokens
from sparkfold.operators.ranking import top_k_ranked

# Added to the document frequency inside idf = ln(N / (df + eps)).
IDF_EPSILON = 0.001
# Number of terms kept in the vocabulary (the terms with the highest df).
VOCABULARY_SIZE = 99


def distinct_documents(df: DataFrame, doc: str, text: str) -> DataFrame:
    """One row per document key, carrying only the key and the text."""
    return df.select(doc, text).dropDuplicates([doc])


def tokens(docs: DataFrame, doc: str, text: str) -> DataFrame:
    """(doc, position 1-based, token, n_tokens) for every token; NULL text gives no rows."""
    with_tokens = docs.select(doc, word_tokens(text).alias("_tokens"))
    exploded = with_tokens.select(doc, F.size("_tokens").cast("int").alias("n_tokens"),
                                  F.posexplode("_tokens").alias("_pos", "token"))
    return exploded.select(doc, (F.col("_pos") + 1).cast("int").alias("position"),
                           "token", "n_tokens")


def _counted(tokens: Column) -> Column:
    """array<struct<term, occurrences>>: the distinct tokens of an array with their counts, found by sorting it."""
    bound = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)  # evaluates the value once

    def counts(ordered: Column) -> Column:
        first = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: (i == 0) | (F.get(ordered, i) != F.get(ordered, i - 1)))
        return bound(first, lambda starts: F.transform(starts, lambda start, at: F.struct(
            F.get(ordered, start).alias("term"),
            (F.coalesce(F.get(starts, at + 1), F.size(ordered)) - start).cast("bigint").alias("occurrences"))))

    return bound(F.array_sort(tokens), counts)


def term_frequency(docs: DataFrame, doc: str, text: str, terms: DataFrame | None = None) -> DataFrame:
    """(doc, term, occurrences, tf) for every distinct term of every document.

    ``docs`` has one row for each document, whose terms are counted in that row.
    With ``terms``, a vocabulary that fits into a broadcast, only these are returned.
    """
    split = docs.select(doc, word_tokens(text).alias("_tokens"))
    counted = split.select(doc, F.size("_tokens").alias("_n"), F.inline(_counted(F.col("_tokens"))))
    if terms is not None:
        counted = counted.join(F.broadcast(terms.select("term")), "term", "left_semi")
    return counted.select(doc, "term", "occurrences", (F.col("occurrences") / F.col("_n")).alias("tf"))


def distinct_terms(docs: DataFrame, text: str, *keep: str) -> DataFrame:
    """(kept columns, term): every term of every document once."""
    return docs.select(*keep, F.explode(F.array_distinct(word_tokens(text))).alias("term"))


def document_frequency(terms: DataFrame, *by: str) -> DataFrame:
    """(term, df): the number of documents containing each term, optionally per group.

    ``terms`` holds each term of a document once.
    """
    return terms.groupBy(*by, "term").agg(F.count(F.lit(1)).cast("long").alias("df"))


def inverse_frequency(found: Column, total: int, eps: float = IDF_EPSILON) -> Column:
    """``ln(total / (found + eps))`` for the number of documents a term was found in."""
    return F.log(F.lit(float(total)) / (found + F.lit(eps)))


def vocabulary(doc_freq: DataFrame, n_docs: int, size: int = VOCABULARY_SIZE,
               eps: float = IDF_EPSILON) -> DataFrame:
    """(rank, term, df, idf) of the ``size`` terms with the highest df, ties by term."""
    top = top_k_ranked(doc_freq, [F.col("df").desc(), F.col("term").asc()], size)
    return top.select("rank", "term", "df", inverse_frequency(F.col("df"), n_docs, eps).alias("idf"))


def collect_vocabulary(vocab: DataFrame) -> list[tuple[int, str, float]]:
    """The vocabulary as (rank, term, idf), in rank order: at most ``size`` rows."""
    return sorted((r["rank"], r["term"], r["idf"]) for r in vocab.collect())


def vocabulary_frame(spark, terms: list[tuple[int, str, float]]) -> DataFrame:
    """The collected vocabulary as a small frame (term_rank, term, idf)."""
    return spark.createDataFrame(terms, "term_rank int, term string, idf double")


def tfidf_scores(tf: DataFrame, vocab: DataFrame, doc: str) -> DataFrame:
    """(doc, term, tf, idf, tfidf) for every document and vocabulary term in it.

    ``vocab`` is bounded by the vocabulary size, so it is broadcast.
    """
    joined = tf.join(F.broadcast(vocab.select("term", "idf")), "term")
    return joined.select(doc, "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def column_name(term: str) -> str:
    """Wide-matrix column of a term: ``t_`` plus the term (the term may be empty)."""
    return f"t_{term}"


def tfidf_wide(docs: DataFrame, terms: list[tuple[int, str, float]], doc: str, text: str, parts: int | None = None) -> DataFrame:
    """One row per document with a vocabulary term; one zero-filled column per term in rank order.

    ``docs`` has one row for each document, and ``terms`` is a collected vocabulary.
    Other tokens are dropped inside the document's own array; the rest are counted
    per document and term in a single grouping.  With ``parts``, the rows come in so
    many partitions, and what is moved there are counts, which pack far better than weights.
    """
    words, known = [t for _, t, _ in terms], vocabulary_frame(docs.sparkSession, terms)
    split = docs.select(doc, word_tokens(text).alias("_tokens"))
    kept = split.select(doc, F.size("_tokens").alias("_n"), F.explode(F.filter("_tokens", lambda token: token.isin(words))).alias("term"))
    counts = kept.join(F.broadcast(known), "term").groupBy(doc, "_n").agg(
        *[F.count_if(F.col("term_rank") == rank).alias(f"_{rank}") for rank, _, _ in terms])
    counts = counts if parts is None else counts.repartition(parts)
    return counts.select(doc, *[(F.col(f"_{rank}") / F.col("_n") * F.lit(idf)).alias(column_name(t)) for rank, t, idf in terms])


def tfidf_long(wide: DataFrame, terms: list[tuple[int, str, float]], doc: str) -> DataFrame:
    """Unpivot the wide matrix to (doc, term_rank, term, tfidf)."""
    cells = F.array(*[F.struct(F.lit(r).cast("int").alias("term_rank"), F.lit(t).alias("term"),
                               F.col(f"`{column_name(t)}`").alias("tfidf"))
                      for r, t, _ in terms])
    return wide.select(doc, F.explode(cells).alias("_c")).select(
        doc, "_c.term_rank", "_c.term", "_c.tfidf")
