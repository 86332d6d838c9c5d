"""The trie against a plain one of Python dictionaries; all chats are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from sparkfold.llm.prefix_trie import SpillingQueue, prefix_trie


def _plain(talks):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for talk, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(talk)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(talk)

    def totals(node):
        below = [totals(c) for c in children[node]]
        own = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    return sorted([(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), *totals(n),
                    hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members], key=repr)


def _trie(spark, talks, **options):
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, position int, role string, text string")
    return prefix_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id bigint"), **options)


@pytest.mark.parametrize("per_shard", [500_000, 40])
def test_matches_a_plain_trie(spark, per_shard):
    rng = random.Random(6)
    talks = {}
    for talk in range(300):
        turns = [(("user", "assistant")[i % 2], rng.choice(["", "a", "é\U0001f600", "yes", "no"])) for i in range(rng.randint(0, 6))]
        # A third of all copy one conversation, another part shares a long beginning.
        talks[talk * 7 - 20] = tuple([("user", "hi"), ("assistant", "hello")] if talk % 3 == 0 else
                                     [("user", "x" * i) for i in range(8)] + turns if talk % 3 == 1 else turns)
    talks[5000] = tuple(("user", "again") for _ in range(150))
    assert sorted(map(tuple, _trie(spark, talks, nodes_per_shard=per_shard).collect()), key=repr) == _plain(talks)


def test_odd_rows(spark):
    schema = "conv_id bigint, position int, role string, text string, node string, shard int"
    turns = spark.createDataFrame([(1, None, "user", "first", "", 0), (1, 0, None, None, "", 0), (2, 5, "user", "first", None, 1),
                                   (2, 6, "", "", "", 2), (2, 6, "", "", "", 2)], schema)
    rows = {r.depth: (r.conv_id, r.n_convs, r.saved_tokens) for r in prefix_trie(turns).collect()}
    assert rows == {0: (1, 2, 5), 1: (1, 2, 5), 2: (1, 2, 0), 3: (2, 1, 0)}
    assert prefix_trie(turns.limit(0)).count() == 0


def test_spilled_messages_come_in_order():
    rng, queue, plain = random.Random(1), SpillingQueue(most=10), defaultdict(int)
    nodes = [bytes([rng.randrange(256) for _ in range(16)]) for _ in range(30)]
    for level in range(-5, 0):
        for _ in range(100):
            node = rng.choice(nodes)
            queue.push((level, node, 1, 2, 3))
            plain[level, node] += 1
    for level, node in sorted(plain)[::2]:
        n = plain[level, node]
        assert queue.take(level, node) == (n, 2 * n, 3 * n)
