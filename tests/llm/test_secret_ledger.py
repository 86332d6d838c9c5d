"""Secrets against Python's own regular expressions; all credentials here are made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from sparkfold.llm.secret_ledger import BASE_RULES, RULES, SecretRule, rule_spans, scan_ledger, secret_digests
from sparkfold.session import fresh_dir

KINDS = ("assign", "access", "hex")
PATTERNS = (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", r"AKIA[A-Z0-9]+", r"[0-9a-f]+")
TEXTS = [None, "", " ", 'token = "0123456789abcdef0123"', "API_KEY:'abcdefghijkl' secret=short", "token: secret: abcdefghijklmn",
         "AKIAABCDEFGHIJKLMN AKIAABCDEFGHIJKLM", "éé\U0001f600 password=hunter2hunter2 fine", "deadbeefdeadbee deadbeefdeadbeef",
         "ToKeN==abcdefghijkl=token=abc", "secret = \"\nsecret", "0123456789abcdef" * 3 + "g", "token=abcdefghijkl" * 3,
         "-----BEGIN RSA PRIVATE KEY-----", "Key toKen=abcdefghijklmnop", "x 0123456789abcdef " * 3000]


def _plain(text):
    spans = []
    for rank, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            if len(m[(2, 0, 0)[rank]]) >= (12, 18, 16)[rank]:
                spans.append((m.start(), rank, m.end()))
    return [f"{KINDS[rank]}:{a}:{b}" for a, rank, b in sorted(spans)]


def _texts():
    rng = random.Random(4)
    parts = ["token", "Secret", "=", ":", " ", "'", '"', "AKIA", "ABCDEFGH", "0123", "abcdef", "é", "\n", "api_key", "apikey", "-", "xyz."]
    return TEXTS + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(400)]


def test_digests(spark):
    texts = _texts()
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[3])], "doc_id bigint, text string").repartition(3)
    result = secret_digests(rows.withColumn("blob", F.lit("other")))
    got = result.where("not (doc_id = 0 and spans != '')").collect()
    assert result.count() == len(texts) + 1 and len(got) == len(texts)
    for r in got:
        plain = _plain(texts[r.doc_id])
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in plain) for k in KINDS], texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(plain).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s.split(":")[0] in KINDS] == plain
    assert next(r.spans for r in got if r.doc_id == TEXTS.index("-----BEGIN RSA PRIVATE KEY-----")) == "private_key:0:31"
    assert secret_digests(rows.limit(0)).count() == 0


def test_scans_only_unseen_blobs_and_rules(spark):
    ledger = fresh_dir(spark, "test-ledger")

    def scan(rows, rules=RULES):
        versions = spark.createDataFrame(rows, "path string, version int, text string, blob string")
        found = {(r.path, r.version): [(s.kind, s.start, s.end) for s in r.findings] for r in scan_ledger(versions, ledger, rules=rules).collect()}
        return found, spark.read.parquet(ledger).count()

    secret = "secret=abcdefghijkl"
    first, size = scan([("a", 1, secret, ""), ("b", 1, secret, ""), ("a", 2, "clean", None)])
    assert first == {("a", 1): [("assign", 0, 19)], ("b", 1): [("assign", 0, 19)], ("a", 2): []}
    assert size == 2 * len(RULES)
    # A new path of a known blob needs no scan; a new blob needs all rules.
    again, size = scan([("c", 1, secret, ""), ("c", 2, "new " + secret, "")])
    assert again == {("c", 1): [("assign", 0, 19)], ("c", 2): [("assign", 4, 23)]}
    assert size == 3 * len(RULES)
    # A new version of one rule is the only thing to scan, and its findings replace the old ones.
    changed = (SecretRule("assign", 2, "secret"), *BASE_RULES[1:])
    newer, size = scan([("a", 1, secret, ""), ("c", 2, "new " + secret, "")], changed)
    assert newer == {("a", 1): [("assign", 0, 6)], ("c", 2): [("assign", 4, 10)]}
    assert size == 3 * len(RULES) + 2


def test_no_python_in_the_plan(spark):
    rows = spark.createDataFrame([("x",)], "text string").select(rule_spans(F.col("text"), RULES[0]))
    assert "Python" not in rows._jdf.queryExecution().toString()
