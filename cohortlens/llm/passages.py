"""Removal of passages that several documents repeat, wherever in a sentence they start and end.

A passage is a run of at least ``min_words`` words, read without regard to case and
spacing.  Two documents share one exactly where they share every window of ``min_words``
words in it, so windows are compared by their hashes.  To compare few of them, each window
is first looked up by its anchor, the few words in it with the smallest hash: equal windows
have equal anchors, and neighbouring windows mostly have the same one.  Only windows whose
anchor stands in several documents are compared themselves.

Lines that are too short for a window can be compared whole.  A few words can be the same
by chance, so such a line counts as repeated only if many documents hold it.  This is left
to the caller to ask for, since it also cuts headers, footers and licence notices out of
documents that repeat nothing else.

The document with the smallest doc_id keeps a repeated passage, at its first place; every
later occurrence is removed, and the places removed are reported as offsets in the
original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import staged
from cohortlens.llm.words import Texts, mix, range_hashes, text_chunks

#: Words of an anchor.
ANCHOR = 8
#: The fewest words of a short line that is compared.
LINE_WORDS = 5


@dataclass
class Windows:
    """Every run of ``size`` words within a text: its digest, row and first word.

    ``words`` has the byte start of every word, ``row_of`` its row, and ``opens`` tells
    whether it is the first of a line.
    """

    size: int
    digests: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    words: np.ndarray
    hashes: np.ndarray
    row_of: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, texts: Texts, size: int) -> Windows:
        start, end = texts.words()
        hashes, rows = texts.hashes(start, end), texts.row_of(start)
        n = max(len(start) - size + 1, 0)
        first = np.flatnonzero(rows[:n] == rows[len(rows) - n :])
        breaks = np.cumsum(texts.data == ord("\n"))[start]
        opens = (np.diff(breaks, prepend=-1) > 0) | (np.diff(rows, prepend=-1) > 0)
        return cls(size, range_hashes(hashes, first, first + size), rows[first], first, start, hashes, rows, opens)

    def anchors(self) -> np.ndarray:
        """The smallest hash of ``ANCHOR`` consecutive words in each window."""
        if not len(self.first):
            return self.digests
        length = min(ANCHOR, self.size)
        at = np.arange(len(self.hashes) - length + 1)
        least, width, span = range_hashes(self.hashes, at, at + length), self.size - length + 1, 1
        while span < width:
            step = min(span, width - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        return least[self.first]

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Digest, first word and number of words of each line that is shorter than a window."""
        bounds = np.append(np.flatnonzero(self.opens), len(self.words))
        first, length = bounds[:-1], np.diff(bounds)
        short = (length >= LINE_WORDS) & (length < self.size)
        first, length = first[short], length[short]
        return range_hashes(self.hashes, first, first + length), first, length

    def keys(self, digests: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Digests told apart by their row."""
        return mix(digests + (self.rows if rows is None else rows).astype(np.uint64))


def _listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a column of lists, and the row of each."""
    lengths = np.diff(column.offsets.to_numpy()) * column.is_valid().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.repeat(np.arange(len(column)), lengths)


def _by_document(found: DataFrame, name: str) -> DataFrame:
    return found.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("digest").alias(name))


def _later(found: DataFrame, least: Column | int = 2) -> DataFrame:
    """``found`` (doc_id, digest and more) with the keeper of each digest that ``least`` documents hold.

    Counting before the join lets Spark split the rows of a digest that very many
    documents hold over several tasks.
    """
    same = [c for c in found.columns if c != "doc_id"]
    held = found.groupBy(*same).agg(F.count("*").alias("n"), F.min("doc_id").alias("keeper")).filter(F.col("n") >= least)
    return found.join(held.drop("n"), same)


def repeated_parts(docs: DataFrame, dealt: DataFrame, min_words: int, common: int | None) -> DataFrame:
    """(doc_id, digest) of every window, and every line of ``common`` documents, that a document with a smaller doc_id holds too.

    ``dealt`` has the same documents as text, doc_id and rest.
    """

    def rows_of(batch: pa.RecordBatch, rows: np.ndarray, digests: np.ndarray) -> list[pa.Array]:
        return [batch.column("doc_id").take(pa.array(rows)), pa.array(digests.view(np.int64))]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            windows = Windows.of(Texts.of(batch.column("text"), lower=True), min_words)
            found = [(windows.anchors(), windows.rows, False)]
            if common:
                lines, first, _ = windows.lines()
                found.append((lines, windows.row_of[first], True))
            for digests, rows, is_line in found:
                _, once = np.unique(windows.keys(digests, rows), return_index=True)
                flags = pa.array(np.full(len(once), is_line))
                yield pa.RecordBatch.from_arrays([*rows_of(batch, rows[once], digests[once]), flags], ["doc_id", "digest", "is_line"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            batch = batch.filter(batch.column("shared").is_valid())
            windows = Windows.of(Texts.of(batch.column("text"), lower=True), min_words)
            shared = np.isin(windows.keys(windows.anchors()), windows.keys(*_listed(batch.column("shared"))))
            rows, digests = windows.rows[shared], windows.digests[shared]
            _, once = np.unique(windows.keys(digests, rows), return_index=True)
            yield pa.RecordBatch.from_arrays(rows_of(batch, rows[once], digests[once]), ["doc_id", "digest"])

    known = docs.filter("doc_id is not null").select("doc_id", "text")
    parts = staged(known.mapInArrow(candidates, "doc_id long, digest long, is_line boolean"), "passage-candidates")
    marked = _later(parts, F.when(F.col("is_line"), common or 0).otherwise(2))
    shared = _by_document(marked.filter("not is_line"), "shared")
    # rest goes along so that the documents are shuffled once for this join and the one that cuts them
    near = dealt.join(shared, F.col("doc_id") == F.col("of"), "left").select("text", "doc_id", "shared", "rest")
    windows = staged(near.mapInArrow(compare, "doc_id long, digest long"), "passage-windows")
    found = _later(windows).unionByName(marked.filter("is_line").drop("is_line"))
    return found.filter("doc_id > keeper").select("doc_id", "digest")


def remove_repeats(docs: DataFrame, min_words: int = 25, common: int | None = None) -> DataFrame:
    """``docs`` with every repeated passage kept in one place only.

    A passage is a run of ``min_words`` words or more that another place holds too.  With
    ``common``, it is also a shorter line, of ``LINE_WORDS`` words at least, that as many
    documents hold.

    ``text`` loses the later occurrences; ``removed`` lists their (start, end) in
    characters of the original text and ``words_removed`` counts their words.  All
    other columns and all rows stay, also those whose text becomes empty.  Texts that
    are null or hold no passage are left alone, and so are rows
    without a doc_id except for repeats within themselves.  Columns of ``docs`` named
    removed or words_removed are replaced.
    """
    docs = docs.drop("removed", "words_removed")
    columns = [c for c in docs.columns if c != "text"]
    rest = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("rest")
    dealt = docs.select("text", F.col("doc_id").alias("doc_id"), rest)
    repeats = _by_document(repeated_parts(docs, dealt, min_words, common), "repeats")
    joined = dealt.join(repeats, F.col("doc_id") == F.col("of"), "left").select("text", "repeats", "rest")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            original = Texts.of(batch.column("text"))
            windows = Windows.of(Texts.of(batch.column("text"), lower=True), min_words)
            words, keys = windows.words, windows.keys(windows.digests)
            # repeats within the text that don't overlap the first place, then those that other documents hold
            _, once, which = np.unique(keys, return_index=True, return_inverse=True)
            drop = windows.first >= windows.first[once][which] + min_words
            repeats = windows.keys(*_listed(batch.column("repeats")))
            drop |= np.isin(keys, repeats)
            digests, first, length = windows.lines()
            line = np.isin(windows.keys(digests, windows.row_of[first]), repeats)
            depth = np.zeros(len(words) + 1, dtype=np.int64)
            depth[windows.first[drop]] += 1
            depth[windows.first[drop] + min_words] -= 1
            depth[first[line]] += 1
            depth[first[line] + length[line]] -= 1
            gone = np.cumsum(depth[:-1]) > 0
            texts, removed = batch.column("text").to_pylist(), [[] for _ in range(batch.num_rows)]
            count = np.bincount(original.row_of(words[gone]), minlength=batch.num_rows)
            for row in np.flatnonzero(count):
                a, b = np.searchsorted(words, original.starts[row : row + 2])
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
                base, data = original.starts[row], original.data[original.starts[row] : original.starts[row + 1]]
                at = np.append(words[a:b] - base, len(data))[edges]
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
                removed[row] = [{"start": int(s), "end": int(e)} for s, e in chars.reshape(-1, 2)]
                keep = np.concatenate([[0], chars, [len(texts[row])]]).reshape(-1, 2)
                texts[row] = "".join(texts[row][s:e] for s, e in keep)
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(texts, pa.string()), spans, pa.array(count, pa.int64())], ["rest", "text", "removed", "words_removed"])

    kind = dict(joined.dtypes)["rest"]
    cleaned = joined.mapInArrow(cut, f"rest {kind}, text string, removed array<struct<start:int,end:int>>, words_removed long")
    own = [F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns]
    return cleaned.select(*own, "removed", "words_removed")
