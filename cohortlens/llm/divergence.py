"""How far the sources of a language differ in the words they use.

1. Count the documents of each language that hold a term, and keep the terms of several
   (:func:`kept_terms`).
2. Build minimal acyclic transducers from the sorted kept terms.  They give every term its
   lexicographic ordinal within the language, and are far smaller than the terms.
3. Stream all texts through the transducers and count each source's terms again, now by
   ordinal (:func:`recount`).
4. Compare the smoothed shares of the terms between sources, and between a source and its
   language.  Ordinals settle ties.

All arithmetic is on integers, so results don't depend on the order of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.staging import staged
from cohortlens.llm.transducer import Transducer
from cohortlens.llm.words import Texts, text_chunks

#: Terms of one transducer, and bytes of the transducers that tasks hold at once.
TERMS, HELD = 500_000, 128 << 20
#: Ordinals and sources that are compared in one step.
BLOCK, TILE = 8192, 64
#: A share of 1 is written as this number.
SCALE = 1_000_000_000
#: Bytes of terms once A to Z are lower-cased: letters, and all characters outside ASCII.
_IN_TERM = np.isin(np.arange(256), [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The row and term number of every term in a batch of texts, and the distinct terms."""
    texts = Texts.of(batch.column("text"), lower=True)
    inside = _IN_TERM[texts.data]
    start, end = texts.spans(inside)
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    found = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(texts.data[inside])).dictionary_encode()
    return texts.row_of(start), found.indices.to_numpy().astype(np.int64), found.dictionary


def kept_terms(texts: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term): the terms that at least ``min_docs`` documents of a language hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, max_bytes=2 << 20):
            rows, term, names = _terms(batch)
            if not len(names):
                continue
            langs = batch.column("lang").dictionary_encode()
            once = np.unique(rows * len(names) + term)
            lang = langs.indices.to_numpy().astype(np.int64)[once // len(names)]
            keys, docs = np.unique(lang * len(names) + once % len(names), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(keys // len(names))), names.take(pa.array(keys % len(names))).cast(pa.string()), pa.array(docs, pa.int64())],
                ["lang", "term", "docs"],
            )

    found = texts.mapInArrow(count, "lang string, term string, docs long")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs).select("lang", "term")


def transducers(kept: DataFrame) -> DataFrame:
    """(number, lang, terms, parts): transducers of up to ``TERMS`` terms each, numbered in the order of their terms."""

    most = TERMS

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("lang").to_pylist(), batch.column("term").to_pylist()))
        split = groupby(enumerate(rows), lambda numbered: (numbered[1][0], numbered[0] // most))
        for number, ((lang, _), group) in enumerate(split, TaskContext.get().partitionId() << 32):
            made = Transducer.of(term.encode() for _, (_, term) in group)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([lang]), pa.array([made.terms]), pa.array([made.parts()], pa.list_(pa.binary()))], ["number", "lang", "terms", "parts"]
            )

    ranges = kept.repartitionByRange(1 + kept.count() // most, "lang", "term").sortWithinPartitions("lang", "term")
    return ranges.mapInArrow(build, "number long, lang string, terms long, parts array<binary>")


@dataclass
class Share:
    """A transducer and the ordinal of its first term in the language."""

    lang: str
    first: int
    transducer: Transducer


def broadcasts(built: DataFrame) -> list[Broadcast]:
    """The stored transducers for the tasks, in groups of ``HELD`` bytes at most or one transducer.

    One row per transducer reaches the driver, and one group at a time.
    """
    size = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + F.length(part))
    groups, held, reached = [], 0, {}
    for row in built.select("number", "lang", "terms", size.alias("size")).orderBy("number").collect():
        if not groups or held + row.size > HELD:
            groups.append({})
            held = 0
        held += row.size
        groups[-1][row.number] = reached.get(row.lang, 0)
        reached[row.lang] = reached.get(row.lang, 0) + row.terms
    out = []
    for first in groups:
        rows = built.filter(F.col("number").between(min(first), max(first))).collect()
        out.append(built.sparkSession.sparkContext.broadcast([Share(r.lang, first[r.number], Transducer.load(r.parts, r.terms)) for r in rows]))
    return out


def recount(texts: DataFrame, shares: Broadcast) -> DataFrame:
    """(lang, source, ordinal, n): how often each source of a language uses the terms of ``shares``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, max_bytes=2 << 20):
            rows, term, names = _terms(batch)
            _, offsets, data = names.buffers()
            edges = np.frombuffer(offsets, np.int64)[: len(names) + 1] if len(names) else np.zeros(1, np.int64)
            data = np.frombuffer(data or b"", np.uint8)
            langs, sources = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
            lang, source = langs.indices.to_numpy()[rows], sources.indices.to_numpy()[rows]
            for code, name in enumerate(langs.dictionary.to_pylist()):
                here = np.flatnonzero(lang == code)
                used, which = np.unique(term[here], return_inverse=True)
                ordinal = np.full(len(used), -1)
                for share in (s for s in shares.value if s.lang == name):
                    found = share.transducer.ordinals(data, edges[used], edges[used + 1])
                    ordinal = np.where(found >= 0, found + share.first, ordinal)
                known = ordinal[which] >= 0
                most = ordinal.max(initial=0) + 1
                pairs, n = np.unique(source[here][known].astype(np.int64) * most + ordinal[which][known], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(n), pa.string()), sources.dictionary.take(pa.array(pairs // most)), pa.array(pairs % most), pa.array(n, pa.int64())],
                    ["lang", "source", "ordinal", "n"],
                )

    return texts.mapInArrow(count, "lang string, source string, ordinal long, n long")


def named(ranked: DataFrame, shares: Broadcast) -> DataFrame:
    """Rows of ``ranked`` with the term of their ordinal as ``item``; rows of other transducers are left out."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [
                next((s.transducer.term(at - s.first).decode() for s in shares.value if s.lang == lang and 0 <= at - s.first < s.transducer.terms), None)
                for lang, at in zip(batch.column("lang").to_pylist(), batch.column("ordinal").to_pylist())
            ]
            columns = [batch.column(c) for c in ("lang", "source", "value", "rank")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(items, pa.string())], ["lang", "source", "value", "rank", "item"])

    return ranked.mapInArrow(name, "lang string, source string, value long, rank int, item string").filter("item IS NOT NULL")


def share_of(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``count`` of the ``total`` uses of ``terms`` terms, from 1."""
    wide = (count + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", wide, (total + terms).cast("decimal(20,0)"))


def compare(shares: pd.DataFrame) -> pd.DataFrame:
    """How far the shares of each source are from those of every other one, summed over a block of terms.

    Rows with ordinal -1 hold the share that a source gives every term that it doesn't use.
    """
    source, names = pd.factorize(shares["source"])
    ordinal, p = shares["ordinal"].to_numpy(), shares["p"].to_numpy()
    unused = ordinal < 0
    table = np.empty((shares["block_terms"].iloc[0], len(names)), dtype=np.int64)
    table[:, source[unused]] = p[unused]
    table[ordinal[~unused] - shares["begin"].iloc[0], source[~unused]] = p[~unused]
    apart = [((table[:, [i]] - table) ** 2 // table).sum(axis=0) for i in range(len(names))]
    a, b = np.divmod(np.arange(len(names) ** 2), len(names))
    tile = shares.groupby("source", sort=False)["tile"].first().to_numpy()
    # a pair is compared where its own two tiles meet
    keep = (a != b) & ((tile[a] != tile[b]) | (shares["low"].iloc[0] == shares["high"].iloc[0]))
    return pd.DataFrame({"lang": shares["lang"].iloc[0], "source": names[a[keep]], "item": names[b[keep]], "value": np.concatenate(apart)[keep]})


def audit(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """How each source of a language differs from the others (part ``pair``) and by which terms (``term``).

    Returns lang, source, part, item, value and rank.  A term's share in a source is
    ``SCALE * (uses + 1) / (all uses + terms)``, rounded down, plus 1.  Two shares p and q
    are ``(p - q)**2 / q`` apart.  ``pair`` has a row for every other source, with the sum
    over all terms kept; ``term`` has the ``top`` terms that a source uses more than its
    language does.

    Null values of text, lang and source count as empty.  A language without kept terms has
    pairs with value 0; a source alone in its language has none.  Repeated documents count
    each time, and an empty table gives no rows.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    built = staged(transducers(staged(kept_terms(texts, min_docs), "kept-terms")), "transducers")
    held = broadcasts(built)
    key = ["lang", "source"]
    if held:
        found = reduce(DataFrame.union, (recount(texts, shares) for shares in held))
    else:
        found = docs.sparkSession.createDataFrame([], "lang string, source string, ordinal long, n long")
    counts = staged(found.groupBy(*key, "ordinal").agg(F.sum("n").alias("n")), "term-counts")

    none = F.lit(0).cast("long")
    groups = texts.select(*key).distinct().join(counts.groupBy(*key).agg(F.sum("n").alias("total")), key, "left")
    groups = groups.join(built.groupBy("lang").agg(F.sum("terms").alias("terms")), "lang", "left")
    groups = groups.select(
        *key, F.coalesce("total", none).alias("total"), F.coalesce("terms", none).alias("terms"),
        F.floor((F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) / TILE).alias("tile"),
    )
    groups = staged(groups, "sources")
    shares = counts.join(groups, key).withColumn("p", share_of(F.col("n"), F.col("total"), F.col("terms")))

    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    all_uses = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("lang_n"))
    usual = share_of(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    over = shares.join(all_uses, ["lang", "ordinal"]).join(langs, "lang").withColumn("q", usual).filter("p > q")
    over = over.select(*key, "ordinal", F.expr("(p - q) * (p - q) div q").alias("value"))
    best = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("value"), "ordinal"))
    ranked = over.withColumn("rank", best).filter(F.col("rank") <= top)
    columns = [*key, "part", "item", "value", "rank"]

    begin = F.col("ordinal") - F.col("ordinal") % BLOCK
    begins = F.sequence(none, F.greatest(F.col("terms") - 1, none), F.lit(BLOCK).cast("long"))
    unused = groups.withColumn("p", share_of(none, F.col("total"), F.greatest("terms", F.lit(1))))
    rows = shares.select(*key, "terms", "tile", "p", "ordinal", begin.alias("begin")).union(
        unused.select(*key, "terms", "tile", "p", F.lit(-1).cast("long"), F.explode(begins))
    )
    tiles = groups.groupBy("lang").agg(F.max("tile").alias("last"))
    dealt = rows.join(tiles, "lang").withColumn("other", F.explode(F.sequence(none, "last"))).select(
        *key, "ordinal", "p", "tile", "begin", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
        F.least(F.lit(BLOCK), F.col("terms") - F.col("begin")).alias("block_terms"),
    )
    apart = dealt.groupBy("lang", "low", "high", "begin").applyInPandas(compare, "lang string, source string, item string, value long")
    pairs = apart.groupBy(*key, "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("value"), "item"))
    pairs = pairs.select(*key, F.lit("pair").alias("part"), "item", "value", place.alias("rank"))
    return reduce(DataFrame.union, (named(ranked, s).withColumn("part", F.lit("term")).select(*columns) for s in held), pairs)
