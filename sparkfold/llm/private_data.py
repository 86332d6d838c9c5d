"""Personal data in whole texts: e-mail and IP addresses, payment cards and phone numbers.

Plain rules find the usual notations.  A character tagger, trained on the spans
that the rules find in a sample of the documents and on the same data in other
notations, adds spans that the rules miss; each must pass a check of its kind.
The tagger reads overlapping windows.  Where two overlap, their scores are averaged,
the more weight the farther a character lies from the window's edge; then one path
of tags is chosen for all neighbouring windows, so no span is cut at a border.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sparkfold.llm.tagger import WINDOW, Tagger, character_classes, train_tagger
from sparkfold.llm.texts import sample_texts, text_slices, whole_text

KINDS = ("email", "ip", "card", "phone")
STRIDE = 48
# Windows scored at once inside a task.
WINDOWS_AT_ONCE = 2048
# How much a window's score of each character counts; where two overlap, both add up to 1.
_OVERLAP = WINDOW - STRIDE
_RISING = (np.arange(1, _OVERLAP + 1, dtype=np.float32) / (_OVERLAP + 1))[:, None]
_WEIGHTS = np.concatenate([_RISING, np.ones((STRIDE - _OVERLAP, 1), np.float32), 1 - _RISING])
SPANS = "array<struct<kind:string,start:int,end:int,rule:boolean>>"
Span = tuple[int, int, int]  # number of the kind, start, end in code points

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Every kind has a digit or an at sign.
_SIGN = re.compile(r"[0-9@]")


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _valid_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their at signs in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def rule_spans(text: str) -> list[Span]:
    """Spans in the usual notations, by kind and start; per kind the leftmost that don't overlap."""
    if not _SIGN.search(text):
        return []
    spans = [(0, a, b) for a, b in _emails(text)]
    spans += [(1, m.start(), m.end()) for m in _IP.finditer(text) if _valid_ip(m[0])]
    for m in _CARD.finditer(text):
        if 16 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append((2, m.start(), m.end()))
    return spans + [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def is_plausible(kind: int, text: str) -> bool:
    """What a span found by the tagger must fulfil."""
    digits = _digits(text)
    if kind == 0:
        return bool(re.fullmatch(r"[\w.%+-]+ ?@ ?[\w-]+(?: ?\. ?[\w-]+)+", text))
    if kind == 1:
        return bool(re.fullmatch(r"[0-9]{1,3}(?: ?[.,] ?[0-9]{1,3}){3}", text)) \
            and _valid_ip(re.sub(r"[ ,]+", ".", text.replace(" ", "").replace(",", ".")))
    if kind == 2:
        return 15 <= len(digits) <= 19 and passes_luhn(digits) and bool(re.fullmatch(r"[0-9]+(?:[ ._/-]{1,2}[0-9]+)*", text))
    return 10 <= len(digits) <= 15 and len(re.findall(r"[0-9]+", text)) >= 3 and not re.search(r"[^0-9 ()./+-]", text)


def respelled(kind: int, text: str, rng: np.random.Generator) -> str:
    """The same data in another notation, to train on."""
    way = rng.integers(3)
    if kind == 0:
        return [text.replace("@", " @ "), text.replace("@", "@ "), text.upper()][way]
    if kind == 1:
        return text.replace(".", [" . ", ", ", ". "][way])
    digits = _digits(text)
    if kind == 2:
        return [".", "/", "  "][way].join(digits[k:k + 4] for k in range(0, len(digits), 4))
    digits = digits[-10:]
    return ["({}) {}-{}", "{}-{}-{}", "{}.{}.{}"][way].format(digits[:3], digits[3:6], digits[6:])


def training_windows(texts: list[str], seed: int = 0, spans_of_text: int = 20,
                     numbers_of_text: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Class windows and tags around the rules' spans, as written and respelled, and around other digits.

    A text gives at most ``spans_of_text`` and ``numbers_of_text`` of them, so that none outweighs the others.
    """
    rng, classes = np.random.default_rng(seed), character_classes()
    windows, tags = [], []

    def add(text: str, spans: list[Span], near: int) -> None:
        start = max(0, near - int(rng.integers(8, WINDOW - 8)))
        codes = np.frombuffer(text[start:start + WINDOW].encode("utf-32-le"), np.uint32)
        window, tag = np.zeros(WINDOW, np.uint8), np.zeros(WINDOW, np.int64)
        window[:len(codes)] = classes[codes]
        for kind, a, b in spans:
            tag[max(0, a - start):max(0, b - start)] = kind + 1
        windows.append(window)
        tags.append(tag)

    for text in texts:
        spans = rule_spans(text)
        for kind, a, b in spans[:spans_of_text]:
            add(text, spans, a)
            left, right = text[max(0, a - WINDOW):a], text[b:b + WINDOW]
            new = respelled(kind, text[a:b], rng)
            around = [(k, s, e) for k, s, e in rule_spans(left)] + [
                (k, s + len(left) + len(new), e + len(left) + len(new)) for k, s, e in rule_spans(right)]
            add(left + new + right, [(kind, len(left), len(left) + len(new)), *around], len(left))
        for m in list(re.finditer(r"[0-9]+", text))[:numbers_of_text]:
            if not any(a <= m.start() < b for _, a, b in spans):
                add(text, spans, m.start())
        add(text, spans, int(rng.integers(0, len(text) + 1)))
    return np.array(windows, np.uint8).reshape(-1, WINDOW), np.array(tags, np.int64).reshape(-1, WINDOW)


def fit_private_tagger(docs: DataFrame, *, max_texts: int = 300, max_chars: int = 200_000, text_col: str = "text") -> Tagger | None:
    """Train on about ``max_texts`` texts with a digit or at sign; None if the rules find nothing there.

    Both limits bound what the driver reads for training: texts longer than
    ``max_chars`` are not drawn.  All texts are searched afterwards, whole.
    """
    text = whole_text(text_col)
    sample, _ = sample_texts(docs.select(text.alias("text")), max_texts,
                             (F.length("text") <= max_chars) & F.col("text").rlike(r"[0-9]{4}|[0-9]\.[0-9]|@"))
    windows, tags = training_windows(sample)
    return train_tagger(windows, tags, tag_count=len(KINDS) + 1) if tags.any() else None


def joined_scores(scores: np.ndarray) -> np.ndarray:
    """Scores by character (characters x tags) from those of neighbouring windows (windows x time x tags)."""
    count, _, tags = scores.shape
    weighted = scores * _WEIGHTS
    joined = np.zeros((count + 1, STRIDE, tags), scores.dtype)
    joined[:-1] += weighted[:, :STRIDE]
    joined[1:, :_OVERLAP] += weighted[:, STRIDE:]
    joined[0, :_OVERLAP] = scores[0, :_OVERLAP]  # only one window reads the ends
    joined[-1, :_OVERLAP] = scores[-1, STRIDE:]
    return joined.reshape(-1, tags)[:count * STRIDE + _OVERLAP]


class SpanFinder:
    """Finds all spans of texts: those of the rules, then those that the tagger adds."""

    def __init__(self, tagger: Tagger | None):
        self.tagger = tagger
        self.classes = character_classes()

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int, bool]]]:
        found = [[(*s, True) for s in rule_spans(t)] for t in texts]
        if self.tagger is not None:
            for row, spans in self._tagged(texts):
                found[row] += [(*s, False) for s in spans
                               if not any(s[1] < b and a < s[2] for _, a, b, _ in found[row])]
        return [sorted(spans) for spans in found]

    def _tagged(self, texts: list[str]) -> Iterator[tuple[int, list[Span]]]:
        """Plausible spans by text.

        A span needs a digit or an at sign, so only windows with one, and their
        neighbours, are read.
        """
        margin = (WINDOW - STRIDE) // 2
        rows, windows = [], []
        for row, text in enumerate(texts):
            signs = {m.start() // STRIDE for m in _SIGN.finditer(text)}
            if signs:
                codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
                padded = np.pad(self.classes[codes], (margin, WINDOW))
                for k in sorted({k + d for k in signs for d in (-1, 0, 1)}):
                    if 0 <= k * STRIDE < len(text):
                        rows.append((row, k))
                        windows.append(padded[k * STRIDE:k * STRIDE + WINDOW])
        if not rows:
            return
        scores = np.concatenate([self.tagger.scores(np.stack(windows[at:at + WINDOWS_AT_ONCE]).T).transpose(1, 0, 2)
                                 for at in range(0, len(windows), WINDOWS_AT_ONCE)])
        place = np.array(rows)
        cuts = np.flatnonzero((np.diff(place[:, 0]) != 0) | (np.diff(place[:, 1]) != 1)) + 1
        runs = []
        for a, b in zip([0, *cuts], [*cuts, len(rows)]):
            row, k = rows[a]
            start = k * STRIDE - margin
            runs.append((row, max(start, 0), joined_scores(scores[a:b])[max(-start, 0):len(texts[row]) - start]))
        tags: dict[int, list[tuple[int, np.ndarray]]] = {}
        for (row, start, _), path in zip(runs, self.tagger.best_paths([run[2] for run in runs])):
            if path.any():
                tags.setdefault(row, []).append((start, path))
        for row, parts in tags.items():
            yield row, self._spans(texts[row], parts)

    @staticmethod
    def _spans(text: str, parts: list[tuple[int, np.ndarray]]) -> list[Span]:
        """Runs of one tag, trimmed and checked."""
        where = np.concatenate([np.arange(start, start + len(path)) for start, path in parts])
        tag = np.concatenate([path for _, path in parts])
        cut = np.flatnonzero(np.append(True, (np.diff(where) != 1) | (np.diff(tag) != 0)))
        spans = []
        for a, b in zip(cut, np.append(cut[1:], len(tag))):
            if tag[a]:
                start, end = int(where[a]), min(int(where[b - 1]) + 1, len(text))
                while start < end and not (text[start].isalnum() or text[start] in "(+"):
                    start += 1
                while end > start and not text[end - 1].isalnum():
                    end -= 1
                if is_plausible(int(tag[a]) - 1, text[start:end]):
                    spans.append((int(tag[a]) - 1, start, end))
        return spans


def private_spans(text: Column | str, tagger: Tagger | None) -> Column:
    """All spans of each whole text by kind and start; ``rule`` tells the rules' spans from added ones."""
    @arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = SpanFinder(tagger)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("rule", pa.bool_())]))
        for batch in batches:
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b, "rule": r} for k, a, b, r in spans]
                            for texts in text_slices(batch) for spans in finder.find(texts)], kind)

    return find(text)


def mask_private(text: Column | str, tagger: Tagger | None) -> Column:
    """Each text with its personal data replaced by the kind in angle brackets; null stays null."""
    @arrow_udf("string")
    def mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = SpanFinder(tagger)
        for batch in batches:
            masked = [masked_text(t, spans) for texts in text_slices(batch) for t, spans in zip(texts, finder.find(texts))]
            yield pa.array([m if v.is_valid else None for m, v in zip(masked, batch)], pa.string())

    return mask(text)


def masked_text(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """Overlapping spans give one mark, named for the one that starts first."""
    parts, end = [], 0
    for kind, a, b, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            parts += [text[end:a], f"<{KINDS[kind]}>"]
        end = max(end, b)
    return "".join(parts) + text[end:]
