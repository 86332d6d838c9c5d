"""Turns a raw document table into packed training sequences.

Each stage reads what its predecessor kept and is written as Parquet before the
next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.jobs import split_off
from sparkfold.llm.packing import pack_documents
from sparkfold.llm.private_data import fit_private_tagger, mask_private
from sparkfold.llm.simhash import one_per_group
from sparkfold.llm.texts import read_table, tokenizer_file
from sparkfold.llm.toxicity import fit_toxicity, toxicity_score
from sparkfold.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model finds clean."""
    labels = read_table(spark, data_dir, "labels").where(~split_off(5, 0)).select("doc_id", F.col("toxic").alias("label"))
    return docs.where(toxicity_score("text", fit_toxicity(docs, labels)) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_per_group(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the length brought up to date."""
    masked = docs.withColumn("text", mask_private("text", fit_private_tagger(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096 tokens, one row per piece."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
