"""SimHash groups against a brute-force version on made-up rows."""

import random
import re

import numpy as np
import xxhash

from sparkfold.llm import simhash
from sparkfold.llm.components import connected_components


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(ids, prints, bits):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for x, i in enumerate(ids):
        for y in range(x):
            if bin(prints[x] ^ prints[y]).count("1") <= bits:
                a, b = find(i), find(ids[y])
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def _texts():
    rng = random.Random(4)
    base = [" ".join(rng.choice(["The", "river", "É", "x\x85y", "of", "stone", "low"]) + str(rng.randint(0, 99))
                     for _ in range(rng.randint(1, 300))) for _ in range(60)]
    near = [t + rng.choice(["", " ", " end", "\t"]) for t in base for _ in range(4)]
    return [None, "", "  \n", "one", "One", "one two", "a b c", "a\x0bb\x1cc d"] + base + near


def test_groups_equal_brute_force(spark):
    texts = _texts()
    rows = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, item string")
    got = {r.doc_id: r for r in simhash.simhash_groups(rows.repartition(4)).collect()}
    ids, prints = [i * 3 for i in range(len(texts))], [_fingerprint(t) for t in texts]
    assert [got[i].fingerprint & (1 << 64) - 1 for i in ids] == prints
    assert {i: got[i].component_id for i in ids} == _components(ids, prints, 3)


def test_crowded_subtries_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTRIE_BLOCK", 16)
    rng = random.Random(8)
    prints = list({0xABCD << 40 ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) for _ in range(300)})
    prints += [rng.getrandbits(64) for _ in range(300)]
    table = spark.createDataFrame([(i, int(np.uint64(p % 2**64).view(np.int64))) for i, p in enumerate(prints)],
                                  "item bigint, fingerprint bigint")
    roots = {r.node: r.component for r in connected_components(simhash.near_links(table, 3)).collect()}
    expected = _components(list(range(len(prints))), [p % 2**64 for p in prints], 3)
    assert {i: roots.get(i, i) for i in expected} == expected


def test_long_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 500), (7, 3), (900, 1000), (1000, 950)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 1000: 900, 950: 900}


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (1, "a b c d e f", "x"), (3, "other words here now", "z"), (None, "a", "n")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, node string")
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3]


def test_unrelated_texts_with_one_id_both_stay(spark):
    rows = [(1, "a b c d e f"), (1, "other words here now"), (2, "other words here now"), (3, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, simhash.one_per_group(docs).collect())) == rows[:2]


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
