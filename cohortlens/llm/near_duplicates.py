"""Documents whose word shingles overlap almost wholly, by a grouped prefix join.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  Such sets must share one of the first few shingles (their
*prefix*) under any fixed order of shingles, so only documents that share a
prefix shingle are compared.  The order puts rare shingles first, which keeps the
lists of documents per shingle short.

1. Count how many documents hold each shingle in a fixed number of counters
   (:func:`shingle_levels`).  Counters shared by several shingles only blur the
   order; the links are the same for any order.
2. Reduce each document to set size, prefix and a 512-bit parity sketch
   (:func:`signatures`), and collapse documents with identical prefixes and sizes
   into groups.
3. Pair groups that share a prefix shingle.  The sizes and parity sketches rule
   out most false pairs without their texts, and no true one.
4. Expand the group pairs to members, verify those on their whole shingle sets and
   join linked documents into components.

A cluster of thousands of copies would give millions of pairs.  Each shingle's
documents are therefore first compared with one of them only, its anchor.  The
second pass compares just the documents that are still in different components,
so a large cluster costs about one comparison per member and no link between
components is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.graph import components
from cohortlens.llm.staging import staged
from cohortlens.llm.words import Texts, mix, text_chunks, windows

#: Counters for the shingle order: 4M, one byte each when sent to tasks.
COUNTERS = 1 << 22
#: Counters that are handed on together.
_BLOCK = 1 << 12
_PARITY_WORDS = 8


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, with the text they belong to, ordered by text.

    A text with fewer than ``width`` words has its whole word sequence as its only
    shingle; a null text or one without words has none.
    """
    texts = Texts.of(column, lower=True)
    start, end = texts.words()
    rows, hashes = texts.row_of(start), texts.hashes(start, end)
    grams, first = windows(hashes, rows, width)
    of = [rows[first]]
    parts = [grams]
    per_text = np.bincount(rows, minlength=len(texts))
    for k in range(1, width):
        short, begin = windows(hashes, rows, k)
        whole = per_text[rows[begin]] == k
        parts.append(mix(short[whole] + np.uint64(k)))
        of.append(rows[begin][whole])
    grams, of = np.concatenate(parts), np.concatenate(of)
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
    return grams[new], of[new]


def shingle_levels(docs: DataFrame, width: int) -> np.ndarray:
    """Document counts of shingles in ``COUNTERS`` counters, as eighths of powers of two.

    Every task counts its own documents and hands on its counters in compressed blocks.
    Other tasks add up the blocks of equal number, so that the data moved is a few bits per
    counter and task.  What reaches the driver has a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in text_chunks(batches):
            at, times = np.unique(shingle_sets(batch.column("text"), width)[0] % np.uint64(COUNTERS), return_counts=True)
            counts[at.astype(np.int64)] += times.astype(np.uint32)
        blocks = counts.reshape(-1, _BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        packed = [zlib.compress(blocks[i].tobytes(), 1) for i in used]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(packed, pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(zlib.decompress(packed.as_buffer()), dtype=np.uint32)
                totals[block] = totals.get(block, 0) + counts.astype(np.int64)
        levels = [np.minimum(8 * np.log2(n + 1), 255).astype(np.uint8).tobytes() for n in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(levels, pa.binary())], ["block", "levels"])

    counted = docs.select("text").mapInArrow(count, "block int, counts binary")
    found = counted.repartition("block").mapInArrow(add, "block int, levels binary").toArrow()
    levels = np.zeros((COUNTERS // _BLOCK, _BLOCK), dtype=np.uint8)
    for block, values in zip(found["block"].to_pylist(), found["levels"].to_pylist()):
        levels[block] = np.frombuffer(values, dtype=np.uint8)
    return levels.reshape(-1)


def signatures(docs: DataFrame, levels: np.ndarray, width: int, percent: int) -> DataFrame:
    """Size, prefix and sketches of every document's shingle set.

    Columns: doc_id, n_shingles, ``same`` (hash of the whole set), ``grouped`` (hash of
    the prefix), ``prefix`` and ``p0`` .. ``p7`` (parity of the set in 512 bins).
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            grams, of = shingle_sets(batch.column("text"), width)
            n = np.bincount(of, minlength=batch.num_rows)
            order = np.lexsort((grams, shared.value[(grams % np.uint64(COUNTERS)).astype(np.int64)], of))
            ranked = grams[order]
            begin = np.concatenate([[0], np.cumsum(n)])
            # a linked set shares at least ceil(percent% of n) shingles
            length = np.where(n > 0, n - (n * percent + 99) // 100 + 1, 0)
            take = np.arange(len(ranked)) - begin[of] < length[of]
            offsets = np.concatenate([[0], np.cumsum(length)])
            prefix = ranked[take]
            sums = lambda x, at: np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])[at])
            place = np.arange(len(prefix), dtype=np.uint64) - offsets[of[take]].astype(np.uint64)
            bins = (grams >> np.uint64(40)) % np.uint64(64 * _PARITY_WORDS)
            odd = np.bincount(of * 64 * _PARITY_WORDS + bins.astype(np.int64), minlength=batch.num_rows * 64 * _PARITY_WORDS) % 2
            parity = np.packbits(odd.astype(np.uint8).reshape(batch.num_rows, -1), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n, pa.int64()),
                    pa.array(sums(mix(grams), begin).view(np.int64)),
                    pa.array(sums(mix(prefix + place), offsets).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(prefix.view(np.int64))),
                    *(pa.array(np.ascontiguousarray(parity[:, i])) for i in range(_PARITY_WORDS)),
                ],
                ["doc_id", "n_shingles", "same", "grouped", "prefix", *(f"p{i}" for i in range(_PARITY_WORDS))],
            )

    fields = ", ".join(f"p{i} long" for i in range(_PARITY_WORDS))
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id long, n_shingles long, same long, grouped long, prefix array<long>, {fields}")


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only for pairs that the sizes or parity sketches prove to be below the threshold.

    Sets that differ in d shingles differ in at most d parity bits, and linked sets
    differ in at most (100 - percent) / (100 + percent) of both sizes together.
    """
    size = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    bits = reduce(lambda x, y: x + y, (F.bit_count(F.col(f"{a}.p{i}").bitwiseXOR(F.col(f"{b}.p{i}"))) for i in range(_PARITY_WORDS)))
    sizes = F.least(f"{a}.n_shingles", f"{b}.n_shingles") * 100 >= F.greatest(f"{a}.n_shingles", f"{b}.n_shingles") * percent
    return sizes & (bits * (100 + percent) <= size * (100 - percent))


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets reach the threshold."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("wanted")).distinct()
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi")
    both = (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text")), "b")
        .select("a", "b", "text_a", "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            grams_a, of_a = shingle_sets(batch.column("text_a"), width)
            grams_b, of_b = shingle_sets(batch.column("text"), width)
            n = batch.num_rows
            size = np.bincount(of_a, minlength=n) + np.bincount(of_b, minlength=n)
            grams, of = np.concatenate([grams_a, grams_b]), np.concatenate([of_a, of_b])
            order = np.lexsort((grams, of))
            grams, of = grams[order], of[order]
            common = np.bincount(of[1:][(grams[1:] == grams[:-1]) & (of[1:] == of[:-1])], minlength=n)
            linked = pa.array(100 * common >= percent * (size - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(linked)

    return both.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Component of linked documents for every row of ``docs``.

    ``width`` is the number of words in a shingle, ``percent`` the least Jaccard
    similarity of linked documents.  Returns doc_id, n_shingles and component_id,
    the smallest doc_id that links reach.  Texts that are null or hold no word have
    no shingles and link with nothing.  Repeated rows stay; a doc_id whose rows
    differ in text is linked wherever one of its texts is.
    """
    signed = staged(signatures(docs, shingle_levels(docs, width), width, percent), "near-duplicate-signatures")
    filled = signed.filter("n_shingles > 0")

    # documents with identical sets are one member, members with identical prefixes and sizes one group
    same = filled.groupBy("same").agg(F.min("doc_id").alias("member"))
    chosen = filled.join(same.withColumnRenamed("same", "of"), (F.col("same") == F.col("of")) & (F.col("doc_id") == F.col("member")), "left_semi")
    chosen = chosen.dropDuplicates(["doc_id", "same"])
    groups = chosen.groupBy("grouped", "n_shingles").agg(F.min("doc_id").alias("head"), F.count("*").alias("members"))
    member = staged(chosen.join(groups, ["grouped", "n_shingles"]).drop("grouped", "same"), "near-duplicate-members")

    # the groups of each prefix shingle, and the group with fewest rarer shingles as its anchor
    listed = member.filter("doc_id = head").select("head", "members", F.posexplode("prefix").alias("place", "shingle"))
    anchors = (
        listed.groupBy("shingle")
        .agg(F.min(F.col("place") * F.lit(1 << 40) + F.pmod(F.xxhash64("head"), F.lit(1 << 40))).alias("first"), F.sum("members").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    lists = staged(
        listed.join(anchors, "shingle").select(
            "shingle", "head", (F.col("place") * F.lit(1 << 40) + F.pmod(F.xxhash64("head"), F.lit(1 << 40)) == F.col("first")).alias("is_anchor")
        ),
        "near-duplicate-lists",
    )
    bare = member.drop("prefix", "members")

    with_head = bare.filter("doc_id != head").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    anchor = lists.filter("is_anchor").select("shingle", F.col("head").alias("anchor"))
    with_anchor = lists.filter("not is_anchor").join(anchor, "shingle").select(F.least("head", "anchor").alias("a"), F.greatest("head", "anchor").alias("b"))
    near = (
        with_head.union(with_anchor).distinct()
        .join(bare.alias("x"), F.col("a") == F.col("x.doc_id"))
        .join(bare.alias("y"), F.col("b") == F.col("y.doc_id"))
        .filter(_may_link("x", "y", percent))
        .select("a", "b")
    )
    links = staged(_verified(staged(near, "near-duplicate-pairs"), docs, width, percent), "near-duplicate-links")

    # whole lists, for members that are still in different components
    labels = components(links)
    placed = bare.join(labels, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id")).drop("node")
    everyone = staged(lists.select("shingle", "head").join(placed, "head"), "near-duplicate-lists")
    shares = everyone.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    main = shares.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("n")).filter("n > 1").drop("n")
    open_lists = everyone.join(main, "shingle")
    rest = (
        open_lists.filter("component != main").alias("x")
        .join(open_lists.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y", percent))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )
    more = _verified(staged(rest, "near-duplicate-pairs"), docs, width, percent)
    labels = components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    return (
        signed.select("doc_id", "n_shingles", "same")
        .join(same, "same", "left")
        .join(labels, F.col("member") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "member", "doc_id").alias("component_id"))
    )


def keep_one_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of every component of near duplicates: the one with the smallest doc_id."""
    first = near_duplicates(docs, width, percent).filter("doc_id = component_id").select(F.col("doc_id").alias("kept_id"))
    return docs.join(first, docs["doc_id"] == first["kept_id"], "left_semi")
