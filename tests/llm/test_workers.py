"""Operators whose workers have no copy of the package; all texts are made up for the test."""

import os
import subprocess
import sys
import tempfile

import sparkfold

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import functions as F
from sparkfold.llm.periodic_runs import run_digests
from sparkfold.llm.prefix_trie import prefix_trie
from sparkfold.llm.text_scores import score_texts
from sparkfold.session import build_session

spark = build_session(master="local[2]", conf={"spark.sql.shuffle.partitions": "2"})
docs = spark.createDataFrame([(i, f"text {i} " * 9) for i in range(30)], "doc_id bigint, text string")
print(score_texts(docs, F.col("doc_id") % 3 == 0).count(), run_digests(docs).count(),
      prefix_trie(docs.select(F.col("doc_id").alias("conv_id"), F.lit(0).alias("position"), F.lit("user").alias("role"), "text")).count())
"""


def test_workers_need_no_installed_package():
    root = os.path.dirname(os.path.dirname(sparkfold.__file__))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and not os.path.isdir(f"{p}/sparkfold")]
    run = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=tempfile.mkdtemp(), env={**os.environ, "PYTHONPATH": os.pathsep.join(paths)},
                         capture_output=True, text=True, timeout=600)
    assert run.stdout.split()[-3:] == ["30", "30", "31"], run.stderr[-3000:]
