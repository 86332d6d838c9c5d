"""SentencePiece BPE encoding and decoding as columns.

Covers BPE models with identity normalisation, a dummy prefix, kept white space
and byte fallback.  Text is cut where no piece can reach across (before a space
run that follows other text, and around line breaks); each distinct word of a
task is encoded once, many words at a time.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from sparkfold.llm.merges import PairTable, merge_rounds
from sparkfold.llm.texts import int_lists, text_slices

SPACE = "▁"  # stands for a space inside pieces
# Distinct words kept per task before the store starts afresh.
KNOWN_WORDS = 400_000


class PieceModel:
    """The vocabulary of a SentencePiece BPE model as plain arrays."""

    def __init__(self, model: bytes):
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(reader.vocab_size())
        pieces = [reader.id_to_piece(i) for i in ids]
        normal = {pieces[i]: i for i in ids
                  if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) or reader.is_unused(i))}
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("pieces reach across words; this model needs another word split")
        self.size = len(pieces)
        self.chars = {p: i for p, i in normal.items() if len(p) == 1}
        self.byte_ids = np.array([reader.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        rows = [(normal[p[:k]], normal[p[k:]], i, -reader.get_score(i)) for p, i in normal.items()
                for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal]
        left, right, merged, cost = zip(*rows)
        self.pairs = (left, right, merged, np.unique(cost, return_inverse=True)[1])
        self.unknown = reader.unk_id()
        byte_of = {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.surfaces = [byte_of[i] if i in byte_of else b"" if reader.is_control(i)
                         else " ⁇ ".encode() if reader.is_unknown(i)
                         else pieces[i].replace(SPACE, " ").encode() for i in ids]


# A line break, or a word with the spaces before it, or spaces alone.
_WORD = re.compile(r"\n| *[^ \n]+| +")


def split_words(text: str) -> list[str]:
    """Words that are encoded independently; the first one carries the dummy prefix."""
    return _WORD.findall(" " + text.replace(SPACE, " ")) if text else []


class WordEncoder:
    """Encodes distinct words to little-endian int32 ids, many at a time."""

    def __init__(self, model: PieceModel):
        self.size, self.byte_ids = model.size, model.byte_ids
        self.table = PairTable(*model.pairs)
        # Characters without a piece keep an id beyond the vocabulary until the end.
        self.char_ids = np.arange(0x110000, dtype=np.int64) + model.size
        for char, i in model.chars.items():
            self.char_ids[ord(" " if char == SPACE else char)] = i

    def encode(self, words: list[str]) -> list[bytes]:
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ids, lengths = merge_rounds(self.char_ids[codes], np.array([len(w) for w in words]), self.table)
        ends = np.cumsum(lengths)
        if (ids >= self.size).any():
            parts = [self.byte_ids[list(chr(i - self.size).encode())] if i >= self.size else [i] for i in ids.tolist()]
            ends = np.cumsum([len(p) for p in parts])[ends - 1]
            ids = np.concatenate(parts)
        flat = ids.astype("<i4").tobytes()
        stops = (ends * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *stops], stops)]


def encode_pieces(text: Column | str, model: bytes) -> Column:
    """The ids (array<int>) of each text, without begin or end ids; null and empty give an empty array."""
    vocabulary = PieceModel(model)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(vocabulary)
        known: dict[str, bytes] = {}
        for batch in batches:
            rows: list[bytes] = []
            for texts in text_slices(batch):
                split = [split_words(t) for t in texts]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                fresh = list({w for words in split for w in words if w not in known})
                if fresh:
                    known.update(zip(fresh, encoder.encode(fresh)))
                rows += [b"".join([known[w] for w in words]) for words in split]
            yield int_lists(rows)

    return encode(text)


def _replace_each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def decode_ids(ids: list[int], surfaces: list[bytes], unknown: int) -> str:
    """The text of a list of ids; each byte outside a valid character gives U+FFFD."""
    codecs.register_error("each_byte", _replace_each_byte)
    data = b"".join([surfaces[i] for i in ids])
    if data.startswith(b" ") and next(i for i in ids if surfaces[i]) != unknown:
        data = data[1:]  # the dummy prefix
    return data.decode("utf-8", "each_byte")


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """The text of each array of ids; null gives the empty text."""
    vocabulary = PieceModel(model)
    surfaces, unknown = vocabulary.surfaces, vocabulary.unknown

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_of = partial(decode_ids, surfaces=surfaces, unknown=unknown)
        for batch in batches:
            yield pa.array([text_of(row.values.to_numpy(zero_copy_only=False).tolist()) if row.is_valid else ""
                            for row in batch], pa.string())

    return decode(ids)
