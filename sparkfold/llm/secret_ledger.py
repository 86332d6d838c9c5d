"""Secrets in versioned texts, found with an incremental ledger, in column functions only.

Every text is a blob named by its SHA-256.  The ledger, a Parquet folder, holds a
row for each blob and version of a rule that was scanned, also where nothing was
found.  A run scans only the pairs that it lacks, each once however many paths and
versions share the blob, appends them, and joins the findings back to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.session import fresh_dir, materialize

LEDGER_SCHEMA = "blob binary, kind string, version int, spans array<struct<start: bigint, end: bigint>>"
PARTS = 16  # tasks that share the paths of one blob
BLOCK = 256  # matches whose places are added up together


@dataclass(frozen=True)
class SecretRule:
    """A regular expression, with the least length of its match or of one group of it.

    A changed rule needs a new version; the ledger then scans every text again for it.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", 1, r"AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", 1, r"[0-9a-f]{16,}"),
)
# Credentials with a form of their own.
FORMAT_RULES = (
    SecretRule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("signed_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    SecretRule("host_token", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
RULES = BASE_RULES + FORMAT_RULES


def rule_spans(text: Column, rule: SecretRule) -> Column:
    """array<struct<start, end>> of the rule's matches, leftmost first, in code points, ends exclusive.

    Matches whose measured part is too short are dropped and their text isn't searched again.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    # The text after the last match has a gap only.
    steps = F.transform(F.filter(found, lambda f: f["hit"].isNotNull()), lambda f: F.struct(
        F.length(f["gap"]).cast("bigint").alias("gap"), F.length(f["hit"]).cast("bigint").alias("size"),
        (F.length(f["value"]) >= rule.least).alias("kept")))
    none = F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)")

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        span = F.array(F.struct(start.alias("start"), (start + step["size"]).alias("end")))
        return F.struct((start + step["size"]).alias("at"), F.when(step["kept"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        begin = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans"))
        return F.concat(done, F.array(F.aggregate(block, begin, add)))

    # A text with very many matches adds them up in blocks, so no long array is copied for each.
    blocks = F.flatten(F.transform(F.array(steps), lambda all_steps: F.transform(
        F.sequence(F.lit(1), F.size(all_steps), F.lit(BLOCK)), lambda i: F.slice(all_steps, i, F.lit(BLOCK)))))
    placed = F.aggregate(blocks, F.array(F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))), add_block)
    return F.when(text.rlike(rule.pattern), F.flatten(F.transform(placed, lambda b: b["spans"]))).otherwise(none)


def scan_ledger(versions: DataFrame, ledger: str, text: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """All columns of ``versions`` but the text, with its findings: array<struct<start, rank, kind, end>>.

    ``rank`` is the place of the kind among ``rules``; findings are sorted by start,
    then rank.  Null texts count as empty.  Repeated rows stay, each with all
    findings.  The folder ``ledger`` is created when it doesn't exist.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(ledger)
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    blob = F.unhex(F.sha2(whole, 256))
    keys = [c for c in versions.columns if c != text]
    row = F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")
    paths = materialize(versions.select(F.struct(*keys, F.lit(0).alias("_")).alias("path"), row.alias("row"), blob.alias("blob")), "paths")

    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    pair = F.struct("kind", "version")
    seen = spark.read.parquet(ledger).where(F.array_contains(current, pair)).groupBy("blob").agg(F.collect_set(pair).alias("seen"))
    # Of all rows with a blob, one lends its text.
    unseen = paths.groupBy("blob").agg(F.min("row").alias("row")).join(seen, "blob", "left") \
        .where(F.size(F.array_except(current, F.coalesce("seen", F.slice(current, 1, 0)))) > 0)
    texts = versions.select(whole.alias("text"), row.alias("row"), blob.alias("blob")).join(unseen, ["blob", "row"])
    scans = [F.when(~F.coalesce(F.array_contains("seen", current[i]), F.lit(False)), F.struct(
        F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), rule_spans(F.col("text"), r).alias("spans")))
        for i, r in enumerate(rules)]
    texts.select("blob", F.explode(F.array_compact(F.array(*scans))).alias("scan")).select("blob", "scan.*") \
        .write.mode("append").parquet(ledger)

    kinds = F.array(*[F.lit(r.kind) for r in rules])
    # Rows that repeat a pair, as two runs at the same time may write them, count once.
    found = spark.read.parquet(ledger).where((F.size("spans") > 0) & F.array_contains(current, pair)) \
        .groupBy("blob", "kind").agg(F.first("spans").alias("spans")) \
        .select("blob", F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), F.array_position(kinds, F.col("kind")).alias("rank"), F.col("kind").alias("kind"), s["end"].alias("end"))).alias("spans")) \
        .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("findings"))
    none = F.expr("cast(array() as array<struct<start: bigint, rank: bigint, kind: string, end: bigint>>)")
    # A blob with very many paths is spread over several tasks.
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    named = paths.withColumn("part", F.pmod("row", F.lit(PARTS)).cast("int")).join(found.withColumn("part", part), ["blob", "part"], "left")
    return named.select(*[F.col("path")[k].alias(k) for k in keys], F.coalesce("findings", none).alias("findings"))


def secret_digests(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): findings of the plain rules counted and digested, and all spans.

    A span reads ``kind:start:end``.  The ledger is a new one unless its folder is given.
    """
    base = [r.kind for r in BASE_RULES]
    found = scan_ledger(docs.select("doc_id", "text"), ledger or fresh_dir(docs.sparkSession, "secret-ledger"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("findings", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{k}") for k in base]
    plain = F.filter("findings", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"))
