"""Packing: ids against the tokenizer library, gapless sequences, little padding."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sparkfold.llm.packing import Packer, pack_documents
from sparkfold.llm.texts import tokenizer_file

# Made-up texts with odd characters, special strings and contractions.
ODD = [None, "", " ", "It's WE'LL i'D. 'S", "<|endoftext|> a<|startoftext|>", "é é ΣΑΣ İ ß 中文", "of%%% 12,345\tx\xa0y\x1cz",
       "x" * 9000, "a\n\n b", "µ ª ½  k", "<|ENDOFTEXT|>"]


def test_pieces_hold_every_token_once(spark):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choice(["The", "and,", "thion", "éa", "x1"]) for _ in range(rng.randint(1, 900))) for _ in range(120)]
    data = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(data.decode())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, start string")
    pieces = pack_documents(docs.repartition(3), data, capacity=512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert [p.start for p in own] == list(np.cumsum([0] + [p.length for p in own])[:-1])
        assert np.frombuffer(b"".join(bytes(p.token_ids) for p in own), "<u4").tolist() == expected, repr(text)
        assert {p.doc_tokens for p in own} == {len(expected)}
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == list(np.cumsum([0] + [p.length for p in parts])[:-1])
        total = sum(p.length for p in parts)
        assert total <= 512 and total & (total - 1) == 0  # no padding at all


def test_costs_are_balanced():
    rng = random.Random(1)
    packer = Packer(4096, 0, 4096)
    for row in range(2000):
        packer.add(row, rng.randint(1, 1500))
    costs = {p[3]: p[5] for p in packer.pack()}
    assert max(costs.values()) < 1.25 * min(costs.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_documents(docs, tokenizer_file("word_bpe_49k.json")).count() == 0
