"""End-to-end jobs over the document, label and vector tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.fingerprints import edited_fingerprints
from sparkfold.llm.packing import pack_documents
from sparkfold.llm.pieces import decode_pieces, encode_pieces
from sparkfold.llm.private_data import KINDS, fit_private_tagger, private_spans
from sparkfold.llm.secret_ledger import secret_digests
from sparkfold.llm.simhash import simhash_groups
from sparkfold.llm.text_scores import score_texts
from sparkfold.llm.texts import read_table, tokenizer_file, whole_text
from sparkfold.llm.token_counts import count_tokens
from sparkfold.llm.toxicity import fit_toxicity, toxicity_score
from sparkfold.llm.vectors import similar_vectors

TOKEN_LIMIT = 1024


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data.

    The counts and the digest cover the spans of the plain rules; ``spans`` has
    all, with those that the tagger adds.  Null and empty texts have none, and
    repeated rows stay.
    """
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", private_spans(whole_text(), fit_private_tagger(docs)).alias("found")) \
        .select("doc_id", "found", F.filter("found", lambda s: s["rule"]).alias("base"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("found").alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document, learned from six sevenths of them."""
    return score_texts(read_table(spark, data_dir, "documents"), split_off(7, 2))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = read_table(spark, data_dir, "documents").select("doc_id", encode_pieces(whole_text(), model).alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(decode_pieces("ids", model), 256).alias("decoded_sha256"))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.98 or more inside their label."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch of every document and of its text with the next document's start as second half."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"))


def split_off(modulus: int, remainder: int):
    """True for rows kept out of training: crc32 of the doc_id as text, modulo ``modulus``."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(modulus)) == remainder, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(toxic) of every document, learned from the labels of four fifths of them."""
    docs, held_out = read_table(spark, data_dir, "documents"), split_off(5, 0)
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(docs, labels)
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score(whole_text(), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether they exceed the context."""
    text = whole_text()
    return read_table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"),
        count_tokens(text, tokenizer_file("byte_bpe_50k.json")).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens, with a checksum of their ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, scanned through a new ledger."""
    return secret_digests(read_table(spark, data_dir, "documents"))
