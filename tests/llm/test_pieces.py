"""SentencePiece columns against the library itself, on rows made up for the test."""

import random

import sentencepiece
from pyspark.sql import functions as F

from sparkfold.llm.pieces import decode_pieces, encode_pieces
from sparkfold.llm.texts import tokenizer_file

ODD = [None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a\n\n b", "▁x ▁", "the the  the", "tab\tand\r\n",
       "éè 中文 \U0001f600!", "<s></s><0x0A><unk>", "a" * 3000, " " * 50 + "x" + " " * 33, "é", "\x00\x01",
       "1234567 1,234.5", "nothing, Nothing. NOTHING"]


def test_matches_the_library(spark):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("abcdehinot  \n.,'1é中") for _ in range(rng.randint(1, 400))) for _ in range(300)]
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(3)
    coded = rows.select("i", encode_pieces(F.col("text"), model).alias("ids"))
    for row in coded.select("i", "ids", decode_pieces("ids", model).alias("back")).collect():
        expected = library.encode(texts[row.i] or "")
        assert list(row.ids) == expected, repr(texts[row.i])
        assert row.back == library.decode(expected), repr(texts[row.i])


def test_decodes_broken_characters_as_the_library(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    lists = [[229, 187], [229], [3 + 0xE4, 3 + 0xB8, 400], [1, 400, 2], [0, 500], [3 + 0xF0, 3 + 0x9F, 3 + 0x41]]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, ids array<int>")
    for row in rows.select("i", decode_pieces("ids", model).alias("back")).collect():
        assert row.back == library.decode(lists[row.i]), lists[row.i]
