"""Every document and vector job over whole tables, also ones with nulls and repeated rows."""

import pytest

from sparkfold.llm import jobs
from tests.llm.test_private_data import _plain

PER_DOCUMENT = [jobs.private_data_spans, jobs.language_model_scores, jobs.piece_round_trips, jobs.document_fingerprints,
                jobs.toxicity_scores, jobs.simhash_components, jobs.document_token_counts, jobs.document_secrets]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda j: j.__name__)
def test_one_row_per_document(spark, odd_dir, job):
    rows = job(spark, odd_dir).collect()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda j: j.__name__)
def test_empty_tables(spark, tmp_path, odd_dir, job):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert job(spark, str(tmp_path)).count() == 0


def test_one_row_per_vector(spark, odd_dir):
    assert len(jobs.vector_links(spark, odd_dir).collect()) == spark.read.parquet(f"{odd_dir}/embeddings.parquet").count()


def test_pieces_cover_all_tokens(spark, odd_dir):
    rows = jobs.packed_documents(spark, odd_dir).collect()
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert sum(r.start == 0 for r in rows) == docs
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)


def test_spans_of_the_documents(spark, tiny_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    for r in jobs.private_data_spans(spark, tiny_dir).collect():
        plain = _plain(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == s[0] for s in plain) for k in range(4)]
        names = ("email", "ip", "card", "phone")
        assert {f"{names[k]}:{a}:{b}" for k, a, b in plain} <= set(r.spans.split(","))
