"""Chat formatting: exact round trips over several layouts; all rows are made up for the test."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from sparkfold.llm.chat import (canonical_turns, format_chats, formatted_conversation_digests, parse_chat,
                                trained_text, turns_of_json)

TRICKY = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|>\\", "<\\\\</s>", "", "é\n\n中",
          "[\\/INST] $1 \\1 <<<</SYS>>"]


def test_turn_rows_round_trip(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t, "x") for i, t in enumerate(TRICKY)]
    rows += [(2, 1, "system", None, "x"), (2, None, None, "first", "x"), (3, 0, "odd role\n<s>", "a", "x")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, turns string")
    chats = format_chats(canonical_turns(table))
    out = {r.conv_id: r for r in chats.select("conv_id", "formatted", parse_chat("formatted").alias("t"),
                                              trained_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [(t.role, t.text) for t in out[1].t] == [(r[2], r[3]) for r in rows if r[0] == 1]
    assert out[1].loss == "".join(TRICKY[1::2])
    assert [(t.role, t.text) for t in out[2].t] == [("", "first"), ("system", "")]
    assert out[3].t[0].role == "odd role\n<s>"
    assert out[1].formatted.count("<|im_end|>") == len(TRICKY) and "[INST]" not in out[1].formatted


def test_json_layouts(spark):
    records = [{"prompt": "a", "response": "b", "id": 1}, {"instruction": "a", "input": "", "output": "b"},
               {"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]},
               {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]},
               {"question": "a", "answer": "b"}, {"other": 1}]
    lines = [json.dumps(r) for r in records] + ["not json", None, "[]"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, record string")
    got = [r.t for r in table.select("i", turns_of_json("record").alias("t")).orderBy("i").collect()]
    assert all([(t.role, t.text) for t in g] == [("user", "a"), ("assistant", "b")] for g in got[:5])
    assert got[5:] == [None] * 4


def test_typed_layouts_and_unknown_ones(spark):
    typed = spark.createDataFrame([(1, "a", "b", "c")], "conv_id int, prompt string, response string, extra string")
    assert [t.text for t in canonical_turns(typed).first().turns] == ["a", "b"]
    with pytest.raises(ValueError):
        canonical_turns(typed.select("conv_id", "extra"))


def test_digests(spark):
    rows = [(5, 1, "assistant", "yes <s>"), (5, 0, "user", "q"), (5, 2, "assistant", None)]
    row = formatted_conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (row.n_turns, row.turns_sha256) == (3, sha("user\nq\nassistant\nyes <s>\nassistant\n\n"))
    assert (row.loss_chars, row.loss_sha256) == (7, sha("yes <s>"))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert formatted_conversation_digests(empty).count() == 0
