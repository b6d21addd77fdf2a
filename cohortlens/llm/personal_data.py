"""Find personal data in texts: by exact patterns, and by a trained sequence model where those miss.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers that stand by
themselves (:func:`pattern_spans`).  They can't tell where one number ends and the next
begins, need a plus sign before phone numbers, and don't know names or bank accounts.

A linear-chain conditional random field finds those.  It labels the pieces of a text, which
are runs of letters, runs of digits and single signs, by their shapes, the shapes around
them and the word before them.  It is trained on a small table of marked sentences.  What it
finds counts only where the digits check out (:func:`checked`) and no pattern has matched.

Words without a capital, digit, @ or + never belong to a span.  They cut a text into short
stretches that are decoded on their own with the same result, many at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.words import mix, text_chunks

#: Kinds of personal data, in the order that spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "name")
#: Labels of pieces: none, then the first and a later piece of each kind.
LABELS = 1 + 2 * len(KINDS)
#: Most labelled rows that the model is trained on.
TRAINED_ON = 10_000
#: Weights of the features (a power of two), and passes of training.
FEATURES, PASSES = 1 << 15, 100

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A run of digits that starts a match is taken whole, as all its ends fail alike.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_NAME = re.compile(r"[^\W\d_]{2,}(?:[ .'-]+[^\W\d_]+)*")
_NOT_DIGIT = re.compile("[^0-9]+")


def _is_card(text: str) -> bool:
    digits = _NOT_DIGIT.sub("", text)
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_phone(text: str) -> bool:
    return 8 <= len(_NOT_DIGIT.sub("", text)) <= 15


def _is_iban(text: str) -> bool:
    code = text.replace(" ", "")
    return bool(_IBAN.fullmatch(code)) and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the patterns match, by kind and place."""
    found, free, last = [], 0, 0
    for at in _DOMAIN.finditer(text):
        # an address starts with the letters before its @, up to the address or @ before it
        start = text.rfind("@", last, at.start()) + 1 or last
        before = text[max(free, start) : at.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        last = at.start() + 1
        if local:
            found.append(("email", at.start() - local, at.end()))
            free = at.end()
    for kind, pattern, check in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if check(m.group())]
    return found


def checked(kind: str, text: str) -> bool:
    """Whether a span that the model found can be what it says."""
    if kind == "email":
        return pattern_spans(text)[:1] == [("email", 0, len(text))]
    if kind == "ip":
        return bool(_IP.fullmatch(text)) and _is_ip(text)
    return bool({"card": _is_card, "phone": _is_phone, "iban": _is_iban, "name": _NAME.fullmatch}[kind](text))


_SPACE, _LOWER, _UPPER, _DIGIT, _SIGN = range(5)


def _class_of(c: str) -> int:
    if c.isspace():
        return _SPACE
    if c.isalpha():
        return _UPPER if c.isupper() else _LOWER
    return _DIGIT if "0" <= c <= "9" else _SIGN


#: Classes of characters; those beyond the table count as lower-case letters.
_CLASSES = np.array([_class_of(chr(i)) for i in range(0x2100)] + [_LOWER], dtype=np.uint8)


@dataclass
class Pieces:
    """The pieces that can be personal data, with their stretch, place in the characters, and features."""

    start: np.ndarray
    end: np.ndarray
    stretch: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Pieces:
        """The pieces of texts that are laid end to end, each followed by a line break."""
        chars = np.frombuffer("".join(f"{text}\n" for text in texts).encode("utf-32-le"), dtype=np.uint32)
        kind = _CLASSES[np.minimum(chars, len(_CLASSES) - 1)]
        full = kind != _SPACE
        edges = np.flatnonzero(np.diff(full, prepend=False))
        begin, stop = edges[::2], edges[1::2]
        hot = (kind == _DIGIT) | (chars == ord("@")) | (chars == ord("+"))
        hot[begin] |= kind[begin] == _UPPER
        # signs such as brackets may stand before the capital
        second = begin[(begin + 1 < stop) & (kind[begin] == _SIGN)] + 1
        hot[second] |= kind[second] == _UPPER
        sums = np.concatenate([[0], np.cumsum(hot, dtype=np.int32)])
        word = np.flatnonzero(sums[stop] > sums[begin])
        begin, stop = begin[word], stop[word]
        # a line break ends a stretch, as does a word that is left out
        breaks = np.concatenate([[0], np.cumsum(chars == ord("\n"), dtype=np.int32)])
        new = np.ones(len(word), dtype=bool)
        new[1:] = (np.diff(word) > 1) | (breaks[begin[1:]] > breaks[stop[:-1]])
        sizes = stop - begin
        at = np.arange(sizes.sum()) + np.repeat(begin - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        group = np.where(kind[at] == _UPPER, _LOWER, kind[at])
        first = np.ones(len(at), dtype=bool)
        first[1:] = (np.diff(at) > 1) | (np.diff(group.astype(np.int8)) != 0) | (group[1:] == _SIGN)
        heads = np.flatnonzero(first)
        start, end = at[heads], at[np.append(heads[1:], len(at)) - 1] + 1 if len(at) else at
        stretch = np.repeat(np.cumsum(new) - 1, sizes)[heads]
        return cls(start, end, stretch, _features(chars, kind, start, end, stretch))


def _features(chars: np.ndarray, kind: np.ndarray, start: np.ndarray, end: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Numbers of the features that each piece has, one column per sort of feature."""
    size = end - start
    upper = np.concatenate([[0], np.cumsum(kind == _UPPER, dtype=np.int32)])
    capitals = upper[end] - upper[start]
    case = np.select([capitals == 0, (capitals == 1) & (kind[start] == _UPPER) & (size > 1), capitals == size], [0, 1, 2], 3)
    letters = 1 + case * 4 + np.minimum(size, 4)
    shape = np.select([kind[start] == _DIGIT, kind[start] == _SIGN], [20 + np.minimum(size, 20), 50 + np.minimum(chars[start], 200)], letters).astype(np.uint64)
    glued = np.zeros(len(start), dtype=np.uint64)
    glued[1:] = end[:-1] == start[1:]

    def beside(values: np.ndarray, step: int) -> np.ndarray:
        """Values of the piece ``step`` places on, 0 outside the stretch."""
        out, n = np.zeros(len(values), dtype=np.uint64), max(len(values) - abs(step), 0)
        here, there = (slice(0, n), slice(step, None)) if step > 0 else (slice(-step, None), slice(0, n))
        out[here] = np.where(stretch[here] == stretch[there], values[there] + np.uint64(1), 0)
        return out

    # the letters of the word before the piece, from its end
    at, before = start - 1, np.zeros(len(start), dtype=np.uint64)
    letter = np.append((kind == _LOWER) | (kind == _UPPER), False)
    for _ in range(3):
        at = np.where(~letter[at] & (at >= 0) & (chars[at] != ord("\n")), at - 1, at)
    for _ in range(10):
        inside = letter[at] & (at >= 0)
        before = np.where(inside, before * np.uint64(1009) + chars[at] % np.uint32(32) + np.uint64(1), before)
        at = np.where(inside, at - 1, at)
    tied = shape * np.uint64(2) + glued
    last, last2, next_, next2 = beside(tied, -1), beside(tied, -2), beside(tied, 1), beside(tied, 2)
    sorts = [(tied,), (last, tied), (tied, next_), (last2, last, tied), (tied, next_, next2), (last, tied, next_), (before, tied)]
    out = np.empty((len(start), len(sorts)), dtype=np.int64)
    for i, values in enumerate(sorts):
        joined = np.full(len(start), i, dtype=np.uint64)
        for value in values:
            joined = mix(joined + value)
        out[:, i] = joined % np.uint64(FEATURES)
    return out


def _steps(stretch: np.ndarray) -> list[np.ndarray]:
    """Pieces by their place in their stretch; each step lists the longest stretches first."""
    if not len(stretch):
        return []
    first = np.flatnonzero(np.diff(stretch, prepend=-1))
    sizes = np.diff(np.append(first, len(stretch)))
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    counts = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    return [first[:n] + t for t, n in enumerate(counts)]


@dataclass
class Model:
    """Weights of each feature and label, and of each pair of adjacent labels."""

    weights: np.ndarray
    pairs: np.ndarray

    def labels(self, pieces: Pieces) -> np.ndarray:
        """The best labels of all stretches (Viterbi).  Around a stretch there is nothing personal."""
        scores = self.weights[pieces.features].sum(axis=1)
        steps, back = _steps(pieces.stretch), np.zeros(scores.shape, dtype=np.int8)
        best = scores.copy()
        for t, at in enumerate(steps):
            if t == 0:
                best[at] += self.pairs[0]
                continue
            reached = best[at - 1][:, :, None] + self.pairs
            back[at] = reached.argmax(axis=1)
            best[at] += reached.max(axis=1)
        out = (best + self.pairs[:, 0]).argmax(axis=1)
        for t in range(len(steps) - 1, 0, -1):
            out[steps[t] - 1] = back[steps[t], out[steps[t]]]
        return out

    def spans(self, texts: list[str]) -> Iterator[tuple[int, str, int, int]]:
        """(text, kind, start, end) of what the model finds and :func:`checked` confirms."""
        pieces = Pieces.of(texts)
        found = self.labels(pieces)
        begins = np.flatnonzero(found % 2 == 1)
        later = (found % 2 == 0) & (found > 0)
        # a span lasts as long as pieces continue it
        ends = np.flatnonzero(~np.append(later[1:], False))
        last = ends[np.searchsorted(ends, begins)] if len(begins) else begins
        offsets = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])])
        rows = np.searchsorted(offsets, pieces.start[begins], side="right") - 1
        places = np.stack([rows, found[begins] // 2, pieces.start[begins] - offsets[rows], pieces.end[last] - offsets[rows]], axis=1)
        for row, kind, start, end in places.tolist():
            if checked(KINDS[kind], texts[row][start:end]):
                yield row, KINDS[kind], start, end


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(labelled: DataFrame, most_rows: int = TRAINED_ON) -> Model:
    """A model of marked texts: ``labelled`` has text and spans (kind, start, end).

    The small table is read on the driver, ``most_rows`` of it at most.  Weights climb the
    likelihood of the labels, less a penalty on large weights.
    """
    rows = labelled.select("text", "spans").filter("text IS NOT NULL").orderBy("text").limit(most_rows).collect()
    pieces = Pieces.of([row.text for row in rows])
    truth, offset = np.zeros(len(pieces.start), dtype=np.int64), 0
    for row in rows:
        for kind, start, end in row.spans or []:
            a, b = np.searchsorted(pieces.start, [offset + start, offset + end])
            truth[a:b] = 2 * KINDS.index(kind) + 2
            truth[a : min(a + 1, b)] -= 1
        offset += len(row.text) + 1
    allowed = np.zeros((LABELS, LABELS))
    for later in range(2, LABELS, 2):
        # a later piece follows the first or a later piece of its own kind only
        allowed[:, later] = -1e4
        allowed[[later - 1, later], later] = 0
    steps = _steps(pieces.stretch)
    closing = np.append(np.diff(pieces.stretch) > 0, True)
    exact = np.zeros((LABELS, LABELS))
    np.add.at(exact, (np.where(np.diff(pieces.stretch, prepend=-1) > 0, 0, np.roll(truth, 1)), truth), 1)
    np.add.at(exact, (truth[closing], 0), 1)
    weights, pairs = np.zeros((FEATURES, LABELS)), np.zeros((LABELS, LABELS))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (weights, pairs)]
    for turn in range(1, PASSES + 1 if len(truth) else 1):
        scores, linked = weights[pieces.features].sum(axis=1), pairs + allowed
        ahead, behind = scores.copy(), np.zeros_like(scores)
        ahead[steps[0]] += linked[0]
        behind[closing] = linked[:, 0]
        for at in steps[1:]:
            ahead[at] += _sum_exp(ahead[at - 1][:, :, None] + linked, 1)
        expected = np.zeros_like(pairs)
        for at in reversed(steps[1:]):
            behind[at - 1] = _sum_exp(linked + (scores[at] + behind[at])[:, None, :], 2)
        total = _sum_exp(ahead + behind, 1)[:, None]
        chance = np.exp(ahead + behind - total)
        for at in steps[1:]:
            expected += np.exp(ahead[at - 1][:, :, None] + linked + (scores[at] + behind[at] - total[at])[:, None, :]).sum(axis=0)
        expected[0] += chance[steps[0]].sum(axis=0)
        expected[:, 0] += chance[closing].sum(axis=0)
        gap = -chance
        gap[np.arange(len(truth)), truth] += 1
        slope = np.zeros_like(weights)
        for column in pieces.features.T:
            np.add.at(slope, column, gap)
        for value, (mean, spread), up in ((weights, moments[0], slope - 0.05 * weights), (pairs, moments[1], exact - expected - 0.05 * pairs)):
            mean += 0.1 * (up - mean)
            spread += 0.01 * (up * up - spread)
            value += 0.1 * mean / (1 - 0.9**turn) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    return Model(weights.astype(np.float32), (pairs + allowed).astype(np.float32))


def marked_sentences(spark: SparkSession) -> DataFrame:
    """The labelled table that comes with the library: text and spans (kind, start, end)."""
    rows = []
    for line in (Path(__file__).parent / "personal_examples.txt").read_text(encoding="utf-8").splitlines():
        if line.startswith("#"):
            continue
        text, spans = "", []
        for part in re.split(r"(\[[a-z]+:[^\]]+\])", line):
            kind, _, value = part[1:-1].partition(":")
            if part.startswith("[") and kind in KINDS:
                spans.append((kind, len(text), len(text) + len(value)))
                part = value
            text += part
        rows.append((text, spans))
    return spark.createDataFrame(rows, "text string, spans array<struct<kind:string,start:int,end:int>>")


def find(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(doc_id, spans) for every row: the personal data in its whole text.

    A span has its kind, start and end in characters, and ``by_pattern``: whether a pattern
    found it.  Spans are ordered by kind, as in ``KINDS``, and start.  The model adds only
    spans that overlap none of the patterns'.  Null and empty texts have no spans; repeated
    rows stay.  ``labelled`` is a small table as :func:`marked_sentences` returns.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(train(marked_sentences(spark) if labelled is None else labelled))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, max_bytes=1 << 18):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found = [[(*s, True) for s in pattern_spans(text)] for text in texts]
            for row, kind, start, end in model.value.spans(texts):
                if not any(a < end and start < b for _, a, b, known in found[row] if known):
                    found[row].append((kind, start, end, False))
            spans = [[dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in sorted(row, key=lambda s: (KINDS.index(s[0]), s[1]))] for row in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")
