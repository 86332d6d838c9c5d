"""Token counts of byte-level BPE tokenizers without producing the tokens.

Most pre-tokens of ordinary text are themselves vocabulary entries.  Which
entries really encode alone as one token is proved once, by merging every entry
of the vocabulary; those pre-tokens count as 1 straight from a lookup.  Only the
rest is merged, each distinct pre-token once per task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from sparkfold.llm.merges import PairTable, merge_rounds
from sparkfold.llm.texts import text_slices

# The split of byte-level BPE: contractions, then letters, numbers or other signs
# with one space before them, then white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Distinct merged pre-tokens kept per task before the store starts afresh.
KNOWN_PRE_TOKENS = 400_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 bytes for
    themselves, the others for code points from 256 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


class ByteVocabulary:
    """Merges of a byte-level BPE tokenizer file, and the entries proved to encode alone."""

    def __init__(self, tokenizer: bytes):
        content = json.loads(tokenizer)
        if content["normalizer"] or not content["pre_tokenizer"].get("use_regex"):
            raise ValueError("only byte-level tokenizers with the standard split are supported")
        vocab = content["model"]["vocab"]
        self.special = [t["content"] for t in content["added_tokens"]]
        characters = byte_characters()
        self.byte_ids = np.array([vocab[c] for c in characters])
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        self.pairs = ([vocab[a] for a, _ in merges], [vocab[b] for _, b in merges],
                      [vocab[a + b] for a, b in merges], range(len(merges)))
        byte_of = {c: b for b, c in enumerate(characters)}
        entries = [bytes(byte_of[c] for c in entry) for entry in vocab]
        counts = self.merged_counts(entries)
        self.whole = [e.decode() for e, n in zip(entries, counts) if n == 1 and _is_text(e)]

    def merged_counts(self, words: list[bytes]) -> list[int]:
        """Tokens of each non-empty word after all merges."""
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        return merge_rounds(symbols, np.array([len(w) for w in words]), PairTable(*self.pairs))[1].tolist()


def _is_text(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True


def count_tokens(text: Column | str, tokenizer: bytes) -> Column:
    """Tokens of each text (bigint), as the tokenizer file gives them without added ones.

    Special tokens written inside a text count as one token each, which is the
    tokenizer's default.  Null and empty texts have 0 tokens.
    """
    vocabulary = ByteVocabulary(tokenizer)

    @arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split = regex.compile(PRE_TOKEN).findall
        special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
        whole = dict.fromkeys(vocabulary.whole, 1)
        known = dict(whole)
        for batch in batches:
            totals: list[int] = []
            for texts in text_slices(batch):
                rows = [[p for part in special.split(t) for p in split(part)] if special.search(t) else split(t)
                        for t in texts]
                if len(known) > len(whole) + KNOWN_PRE_TOKENS:
                    known = dict(whole)
                fresh = list({p for row in rows for p in row if p not in known})
                if fresh:
                    known.update(zip(fresh, vocabulary.merged_counts([p.encode() for p in fresh])))
                totals += [sum([known[p] for p in row]) + len(special.findall(t)) for row, t in zip(rows, texts)]
            yield pa.array(totals, pa.int64())

    return count(text)
