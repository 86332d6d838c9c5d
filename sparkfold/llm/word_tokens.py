"""Token ids of a lower-casing word BPE tokenizer, with each distinct word encoded once.

White space never belongs to a token of such a tokenizer, so the chunks between
spaces are encoded independently.  Chunks of Latin-1 characters are split and
merged here, many at a time; any other chunk goes through the tokenizer library.
"""

from __future__ import annotations

import json

import numpy as np
import regex
from tokenizers import Tokenizer

from sparkfold.llm.merges import PairTable, merge_rounds
from sparkfold.llm.token_counts import byte_characters

# Distinct chunks kept before the store starts afresh.
KNOWN_CHUNKS = 400_000
# Contractions, words, single digits and runs of other signs.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


class WordVocabulary:
    """What a tokenizer file of this kind says, as plain data that travels with a task."""

    def __init__(self, tokenizer: bytes):
        content = json.loads(tokenizer)
        steps = [n["type"] for n in (content["normalizer"] or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or content["model"]["end_of_word_suffix"] != "</w>":
            raise ValueError("only lower-casing word tokenizers with word ends are supported")
        self.file = tokenizer
        self.special = [t["content"] for t in content["added_tokens"]]
        vocab = content["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        self.pairs = ([vocab[a] for a, _ in merges], [vocab[b] for _, b in merges],
                      [vocab[a + b] for a, b in merges], range(len(merges)))
        self.inner = [vocab[c] for c in byte_characters()]
        self.last = [vocab[c + "</w>"] for c in byte_characters()]


class WordTokenizer:
    """Encodes texts to little-endian uint32 ids, without added tokens."""

    def __init__(self, vocabulary: WordVocabulary):
        self.library = Tokenizer.from_str(vocabulary.file.decode())
        self.table = PairTable(*vocabulary.pairs)
        self.inner, self.last = np.array(vocabulary.inner), np.array(vocabulary.last)
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
        self.split = regex.compile(PRE_TOKEN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        rows = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        known = self.known
        fresh = {c for row in rows for c in row if c not in known}
        if fresh:
            self._learn(fresh)
        return [b"".join([known[c] for c in row]) for row in rows]

    def _learn(self, chunks: set[str]) -> None:
        # Most chunks are a word, or a word with a comma or full stop behind it.
        words, ended, own, other = {}, {}, {}, []
        for chunk in chunks:
            if not (chunk.isascii() or max(chunk) < "Ā"):
                other.append(chunk)
            elif chunk.isalpha():
                words[chunk] = chunk.lower()
            elif chunk.endswith((",", ".")) and chunk[:-1].isalpha():
                ended[chunk] = chunk[:-1].lower()
            elif self.special.search(chunk):
                other.append(chunk)
            else:
                own[chunk] = self.split(chunk.lower())
        ids = self._merged(list({",", ".", *words.values(), *ended.values(), *(t for ts in own.values() for t in ts)}))
        known = self.known
        known.update(zip(words, map(ids.__getitem__, words.values())))
        for chunk, word in ended.items():
            known[chunk] = ids[word] + ids[chunk[-1]]
        for chunk, tokens in own.items():
            known[chunk] = b"".join([ids[t] for t in tokens])
        for chunk in other:
            coded = self.library.encode(chunk, add_special_tokens=False)
            known[chunk] = np.array(coded.ids, "<u4").tobytes()

    def _merged(self, words: list[str]) -> dict[str, bytes]:
        data = [w.encode() for w in words]
        lengths = np.array([len(d) for d in data])
        codes = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[codes]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[codes[ends]]
        ids, lengths = merge_rounds(symbols, lengths, self.table)
        flat = ids.astype("<u4").tobytes()
        stops = (np.cumsum(lengths) * 4).tolist()
        return {w: flat[a:b] for w, a, b in zip(words, [0, *stops], stops)}
