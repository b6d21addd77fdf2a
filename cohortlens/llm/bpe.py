"""Byte-pair encoding of documents with a vocabulary file, and its decoding.

Vocabulary files are JSON files of the ``tokenizers`` library, whose results are
matched exactly.  The merges are done on each word's part boundaries
(:func:`merge`).  Words repeat, so a Python worker keeps the ids of the words it has
met, up to ``KEPT`` at a time.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cohortlens.llm.words import text_chunks

#: Encoded words that a task keeps before it drops those that the texts at hand don't use.
KEPT = 300_000
#: Words with more parts than this are merged through a heap, which doesn't rescan them.
SHORT = 64
_NO_RANK = 1 << 40
#: Characters outside plain Latin text: controls that count as white space to some
#: splitters only, and letters that may have another normal form.
_UNUSUAL = re.compile("[\x1c-\x1f\x85\xa0\u0250-\U0010ffff]")
#: Byte-level vocabularies write printable Latin-1 characters as themselves and the
#: other bytes, in order, as the characters from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_BYTES = {letter: b for b, letter in _LETTERS.items()}


def _plain_pattern(pattern: str) -> str:
    """A splitting pattern for plain Latin text, with letters and numbers spelled out for the faster ``re``."""
    for kind in "LN":
        members = "".join(c for c in map(chr, range(0x250)) if unicodedata.category(c)[0] == kind)
        pattern = pattern.replace(f"[\\p{{{kind}}}]", f"[{members}]").replace(f"\\p{{{kind}}}", members)
    return pattern


class Merges:
    """Merge ranks of adjacent token pairs."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        keys = np.array([a << 32 | b for a, b in pairs], dtype=np.int64)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.merged = np.array(merged, dtype=np.int64)
        self.ranks = {int(key): rank for rank, key in enumerate(keys)}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``_NO_RANK`` where the pair doesn't merge or a part is missing (-1)."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.by_key[at], _NO_RANK)

    def merge(self, parts: np.ndarray) -> np.ndarray:
        """Merge the adjacent parts of many short words, each in rank order and leftmost first.

        A row of ``parts`` holds one word: a token id per part, then -1.  Its entries stand
        for the part boundaries, and ``near`` holds the rank of each adjacent pair.  Every
        pass finds the smallest rank of each row, deletes that boundary and refreshes the
        ranks on both sides of it.
        """
        width = parts.shape[1]
        parts = np.pad(parts, ((0, 0), (1, 1)), constant_values=-1)
        near = self.rank(parts[:, :-1], parts[:, 1:])
        live, column = np.arange(len(parts)), np.arange(width + 1)
        while len(live):
            own = near[live]
            at = own.argmin(axis=1)
            best = own[np.arange(len(live)), at]
            go = best < _NO_RANK
            live, own, at, best = live[go], own[go], at[go], best[go]
            row = np.arange(len(live))
            kept = parts[live]
            kept[row, at] = self.merged[best]
            kept[:, :-1] = np.take_along_axis(kept, column + (column > at[:, None]), 1)
            own[:, :-1] = np.take_along_axis(own, column[:-1] + (column[:-1] >= at[:, None]), 1)
            kept[:, -1], own[:, -1] = -1, _NO_RANK
            own[row, at - 1] = self.rank(kept[row, at - 1], kept[row, at])
            own[row, at] = self.rank(kept[row, at], kept[row, at + 1])
            parts[live], near[live] = kept, own
        return parts[:, 1:-1]


def merge_long(parts: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """The merges of one long word, with a heap of candidate pairs over a linked list of parts."""
    n = len(parts)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i) for i in range(n - 1) if (r := ranks.get(parts[i] << 32 | parts[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        best, i = heapq.heappop(heap)
        j = after[i]
        if parts[i] < 0 or j >= n or ranks.get(parts[i] << 32 | parts[j]) != best:
            continue
        parts[i], parts[j], after[i] = merged[best], -1, after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n and (r := ranks.get(parts[a] << 32 | parts[b])) is not None:
                heapq.heappush(heap, (r, a))
    return [p for p in parts if p >= 0]


class Vocabulary:
    """Tokens, merges and special tokens of a vocabulary file that drops white space between words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splitter = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        if splitter["type"] != "Split" or splitter["behavior"] != "Removed" or not splitter["invert"]:
            raise ValueError(f"{path} doesn't drop the white space between words")
        ids = self.ids = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = Merges([(ids[a], ids[b]) for a, b in pairs], [ids[a + b] for a, b in pairs])
        end = model.get("end_of_word_suffix") or ""
        letters = [chr(_LETTERS.get(b, b)) for b in range(256)]
        self.inner = np.array([ids[c] for c in letters])
        self.last = np.array([ids[c + end] for c in letters])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.library = Tokenizer.from_file(path)
        self.pieces_of = re.compile(_plain_pattern(splitter["pattern"]["Regex"])).findall
        self.latin = str.lower if {"type": "Lowercase"} in spec["normalizer"]["normalizers"] else str
        self.known: dict[str | bytes, bytes] = {name.encode(): np.int32(i).tobytes() for name, i in self.special.items()}

    def tokens(self) -> list[str]:
        """Token texts by id."""
        by_id = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        return [by_id.get(i, "") for i in range(max(by_id) + 1)]

    def _encode_pieces(self, new: list[str]) -> None:
        """Add the ids of new pieces."""
        pieces = [piece.encode() for piece in new]
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        for low, high in ((0, 3), (3, 4), (4, 5), (5, 6), (6, 7), (7, 8), (8, 9), (9, 10), (10, 12), (12, 14), (14, 17), (17, 21), (21, 32), (32, SHORT)):
            for chosen in np.array_split(np.flatnonzero((sizes > low) & (sizes <= high)), 1 + len(pieces) * high // 500_000):
                if not len(chosen):
                    continue
                group = [pieces[i] for i in chosen]
                inside = np.arange(high) < sizes[chosen, None]
                parts = np.full(inside.shape, -1, dtype=np.int64)
                parts[inside] = self.inner[np.frombuffer(b"".join(group), dtype=np.uint8)]
                parts[np.arange(len(group)), sizes[chosen] - 1] = self.last[[p[-1] for p in group]]
                parts = self.merges.merge(parts)
                packed = parts[parts >= 0].astype(np.int32).tobytes()
                stops = (4 * np.cumsum((parts >= 0).sum(axis=1))).tolist()
                self.known.update((new[i], packed[a:b]) for i, a, b in zip(chosen.tolist(), [0, *stops], stops))
        for i in np.flatnonzero(sizes > SHORT):
            parts = self.inner[np.frombuffer(pieces[i], dtype=np.uint8)].tolist()
            parts[-1] = int(self.last[pieces[i][-1]])
            self.known[new[i]] = np.array(merge_long(parts, self.merges.ranks, self.merges.merged.tolist()), dtype=np.int32).tobytes()

    def _split(self, text: str) -> list[str | bytes]:
        """Pieces that merges never leave, and special tokens as bytes."""
        if self.split and "<" in text and len(parts := self.split.split(text)) > 1:
            return [p for part in parts for p in ([part.encode()] if part in self.special else self._split(part))]
        if not _UNUSUAL.search(text):
            return self.pieces_of(self.latin(text))
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [piece.translate(_BYTES).encode("latin-1").decode() for piece, _ in pieces if piece]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, as packed 32-bit integers."""
        split = [self._split(text) for text in texts]
        pieces = set().union(*split)
        new = pieces - self.known.keys()
        if len(self.known) + len(new) > KEPT:
            special = {name.encode() for name in self.special}
            self.known = {piece: ids for piece, ids in self.known.items() if piece in pieces or piece in special}
        self._encode_pieces(list(new))
        known = self.known.__getitem__
        return [b"".join(map(known, parts)) for parts in split]


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, loaded once per Python process with the words it has met."""
    return Vocabulary(path)


@cache
def token_texts(path: str) -> tuple[pa.Array, bool]:
    """Token texts by id, and whether they are joined with spaces; decoding needs no merges in memory."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    by_id = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([by_id.get(i, "") for i in range(max(by_id) + 1)], pa.string()), spec.get("decoder") is None


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """(doc_id, ids) for every row: the token ids of the whole text.

    ``vocabulary_path`` is a path that every executor can read.  Null and empty texts
    have no ids.  Repeated rows stay.
    """
    path = vocabulary_path or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in text_chunks(batches):
            packed = words.encode([text or "" for text in batch.column("text").to_pylist()])
            offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])])
            ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)], ["doc_id", "ids"])
        # Spark uses this process for other stages, too, and they need the memory
        vocabulary.cache_clear()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """(doc_id, ids, text): the tokens of each row's ids, joined as the library joins them.

    Vocabularies without a decoder, such as the default one, join tokens with spaces.
    """
    path = vocabulary_path or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, plain = token_texts(path)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = pc.fill_null(batch.column("ids"), pa.scalar([], batch.column("ids").type))
                if plain:
                    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
                    text = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens.take(ids.flatten())), " ")
                else:
                    text = pa.array(vocabulary(path).library.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, text], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
