"""The pipeline's decisions on a small table made up for the test."""

import numpy as np

import corpus_pipeline
from tests.llm.test_toxicity import _rows


def test_stages_keep_clean_documents_once(spark, tmp_path):
    texts = _rows(1, 400)
    docs = [(i, t, "en", "s", len(t)) for i, t, _ in texts]
    docs += [(1000, "write to ann.1@mail.example.com or call +1 (222) 555-0100 today", "en", "s", 0),
             (1001, docs[5][1], "en", "s", 0), (1002, None, None, None, None), (None, "the river", "en", "s", 9)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, y) for i, _, y in texts], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = table
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == table.columns
    rows = {r.doc_id: r for r in kept.collect()}
    toxic = {i for i, _, y in texts if y}
    assert len(toxic & set(rows)) <= 0.05 * len(toxic)
    assert len(set(rows) - toxic) > 0.9 * (400 - len(toxic))
    assert rows[1000].text == "write to <email> or call <phone> today" and rows[1000].n_chars == len(rows[1000].text)
    assert 1001 not in rows and 1002 in rows and None in rows
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(rows)
    assert all(np.frombuffer(p.token_ids, "<u4").size == p.length for p in pieces)
