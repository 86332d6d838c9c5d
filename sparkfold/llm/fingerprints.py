"""Document fingerprints: bottom-k sketches of word shingles, in column functions only.

A sketch (array<bigint>, ascending) holds the ``k`` smallest distinct hashes of a
text's shingles.  Sketches of parts merge to the sketch of the whole, and two
sketches estimate how much their texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.session import shuffle_partitions

SKETCH_SIZE = 64
SHINGLE_WORDS = 5
RANGE_BYTES = 64 << 20  # of the texts that one task puts in order


def sketch(text: Column | str, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text; empty for texts without words.

    The shingle of a word is the word with the ``width - 1`` before it, so the first
    words of a text have shorter ones and even one word gives a shingle.
    """
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    # The words enter through a one-item array, so that they are split once.
    hashes = F.flatten(F.transform(F.array(words), lambda ws: F.transform(
        ws, lambda _, i: F.xxhash64(F.slice(ws, F.greatest(i - (width - 2), F.lit(1)), F.least(i + 1, F.lit(width)))))))
    return F.slice(F.array_sort(F.array_distinct(hashes)), 1, k)


def merge_sketches(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    """The sketch of all shingles of both."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def resemblance(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all of both (0 to 1); 1 for two empty texts."""
    both = merge_sketches(a, b, k)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(a: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    a = F.col(a) if isinstance(a, str) else a
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` holds too (0 to 1)."""
    j = resemblance(a, b, k)
    own, other = distinct_shingles(a, k), distinct_shingles(b, k)
    return F.when(own == 0, 1.0).otherwise(F.least(F.lit(1.0), j * (own + other) / ((1 + j) * own)))


def sketch_text(a: Column | str) -> Column:
    """The sketch as a string: 16 hex digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def _range_number(key: Column, cuts: list[float], first: int = 0) -> Column:
    """How many of the ascending ``cuts`` are at most ``key``, as a balanced tree of comparisons."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return F.when(key < cuts[middle], _range_number(key, cuts[:middle], first)) \
        .otherwise(_range_number(key, cuts[middle + 1:], first + middle + 1))


def with_next(rows: DataFrame, key: str, columns: dict[str, str], ranges: int | None = None) -> DataFrame:
    """Adds to each row values of the row with the next larger ``key``; the last one gets those of the first.

    ``columns`` maps new names to existing columns.  The key is cut into ranges of
    about equal numbers of rows, and the first row of each range is also dealt to
    the range before it: one shuffle, and no task sees more than a range.  Rows
    with equal keys follow each other in an order fixed by their content; rows
    without a key come before all others.
    """
    spark = rows.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(F.col(key).cast("double").alias("k"))
    cuts = sorted(set(keys.approxQuantile("k", [i / ranges for i in range(1, ranges)], 0.1 / ranges))) if ranges > 1 else []
    own = F.when(F.col(key).isNull(), 0).otherwise(_range_number(F.col(key).cast("double"), cuts))
    # One row for each range.
    firsts = sorted((r["r"], r["k"]) for r in rows.where(F.col(key).isNotNull()).groupBy(own.alias("r"))
                    .agg(F.min(key).alias("k")).collect())
    guests = [(k, firsts[i - 1][0], int(i == 0)) for i, (_, k) in enumerate(firsts)]
    guest_rows = spark.createDataFrame(guests, f"_first {dict(rows.dtypes)[key]}, _range int, _wrap int")
    places = F.array_compact(F.array(
        F.struct(own.alias("range"), F.lit(0).alias("wrap"), F.lit(False).alias("guest")),
        F.when(F.col("_first").isNotNull(), F.struct(F.col("_range").alias("range"), F.col("_wrap").alias("wrap"),
                                                     F.lit(True).alias("guest")))))
    dealt = rows.join(F.broadcast(guest_rows), F.col(key) == F.col("_first"), "left") \
        .select(*rows.columns, F.explode(places).alias("_place"))
    order = Window.partitionBy("_place.range").orderBy("_place.wrap", "_place.guest", key, F.xxhash64(*columns.values()))
    return dealt.withColumns({new: F.lead(old).over(order) for new, old in columns.items()}) \
        .where(~F.col("_place.guest")).drop("_place")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how near they are.

    The edited text has the last half of the code points (rounded down) replaced
    by the first as many of the next document.  ``near_edited`` and ``near_next``
    estimate the resemblance to the edited text and to the next document.  Null
    texts count as empty, and two empty texts are fully alike.  Repeated rows stay;
    each is followed by the next of them.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(shuffle_partitions(docs.sparkSession), -(-size // RANGE_BYTES))
    rows = with_next(texts.withColumn("sketch", sketch("text")), "doc_id", {"next_text": "text", "next_sketch": "sketch"}, ranges)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    return rows.withColumn("edited", edited).withColumn("edited_sketch", sketch("edited")).select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        sketch_text("sketch").alias("fingerprint"), sketch_text("edited_sketch").alias("edited_fingerprint"),
        resemblance("sketch", "edited_sketch").alias("near_edited"),
        resemblance("sketch", "next_sketch").alias("near_next"))
