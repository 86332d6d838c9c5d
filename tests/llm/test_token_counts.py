"""Token counts against the tokenizer library, on rows made up for the test."""

import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfold.llm.texts import tokenizer_file
from sparkfold.llm.token_counts import ByteVocabulary, count_tokens

ODD = [None, "", " ", "\n\n a", "it's we'll I'd", "<|endoftext|>", "a<|endoftext|> <|endoftext|>b", "é中文\U0001f600",
       "12345 67", "x" * 5000, "a  b   c\t\td ", "\x1c\x85\xa0 end", "the the", "<|endoftext", "ſ's"]


def test_matches_the_library(spark):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("abcdehinorst  \n.,'1é中") for _ in range(rng.randint(1, 500))) for _ in range(300)]
    data = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(data.decode())
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(3)
    for row in rows.select("i", count_tokens(F.col("text"), data).alias("n")).collect():
        assert row.n == len(library.encode(texts[row.i] or "", add_special_tokens=False).ids), repr(texts[row.i])


def test_whole_tokens_are_proved():
    data = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(data.decode())
    whole = set(ByteVocabulary(data).whole)
    assert len(whole) > 40_000
    for entry in random.Random(1).sample(sorted(whole), 2000):
        ids = library.model.tokenize("".join(chr(c) for c in _mapped(entry)))
        assert len(ids) == 1, entry


def _mapped(entry):
    from sparkfold.llm.token_counts import byte_characters
    table = byte_characters()
    return [ord(table[b]) for b in entry.encode()]
