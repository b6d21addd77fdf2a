"""Mix the sources of a corpus in target proportions, in blocks of equal length.

1. Lay each source's documents end to end and cut the words into blocks of
   ``BLOCK`` words (:func:`packed`).
2. Set each source's target from its weight (:func:`targets`) and draw how many
   blocks of each source every output shard gets, from a multinomial distribution.
3. Number a source's drawn slots through all shards.  Slot j takes the block that the
   source's pseudorandom permutation puts at j, so every block is used once before any
   is used again.
4. Join drawn slots and blocks by source and block number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.permutation import permute
from cohortlens.llm.staging import staged
from cohortlens.llm.words import Texts, text_chunks

#: Words of a block and blocks of an output shard.
BLOCK, SHARD = 128, 8192
#: Weights of the sources in code point order of their names, over and over; null comes last.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix for each word of the corpus, and the most often that any word is used.
SHARE, REPEATS = 1.5, 2
#: Parts that a source's documents are laid out in, so that no task holds a whole source.
PARTS = 1024


@dataclass
class Source:
    number: int
    name: str | None
    size: int
    target: float = 0.0
    slots: int = 0

    @property
    def blocks(self) -> int:
        return -(-self.size // BLOCK)


def word_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): words of every row's text; null and empty texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            texts = Texts.of(batch.column("text"))
            size = np.bincount(texts.row_of(texts.words()[0]), minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(size, pa.int64())], ["doc_id", "source", "size"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("source").cast("string"), "text").mapInArrow(count, f"doc_id {kind}, source string, size long")


def targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, none above ``most`` times its size; the excess is shared again by weight."""
    out, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    while open_:
        rate = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * rate >= most * sizes[i]]
        for i in full or open_:
            out[i] = float(min(weights[i] * rate, most * sizes[i]))
        if not full:
            break
        total -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return out


def plan_sources(counts: DataFrame) -> list[Source]:
    """Size, target and number of drawn blocks per source: one row per source reaches the driver."""
    rows = counts.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    plan = [Source(i, r.source, r.size) for i, r in enumerate(rows)]
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(plan))]
    for source, target in zip(plan, targets([s.size for s in plan], weights, SHARE * sum(s.size for s in plan), REPEATS)):
        source.target = target
        source.slots = min(round(target / source.size * source.blocks), REPEATS * source.blocks) if source.size else 0
    return plan


def packed(counts: DataFrame, plan: list[Source]) -> DataFrame:
    """Every row with its source's figures and ``begin``, its first word's place in the source."""
    spark = counts.sparkSession
    known = spark.createDataFrame([(s.number, s.name, s.size, s.target) for s in plan], "number int, name string, source_size long, target double")
    parts = counts.join(known, F.col("source").eqNullSafe(F.col("name"))).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    before = (
        parts.groupBy("number", "part")
        .agg(F.sum("size").alias("n"))
        .select(F.col("number").alias("of"), F.col("part").alias("at"), (F.sum("n").over(Window.partitionBy("number").orderBy("part")) - F.col("n")).alias("before"))
    )
    own = Window.partitionBy("number", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("upto", F.sum("size").over(own))
    return placed.join(before, (F.col("number") == F.col("of")) & (F.col("part") == F.col("at"))).select(
        "doc_id", "number", "size", "source_size", "target", (F.col("before") + F.col("upto") - F.col("size")).alias("begin")
    )


def draws(spark, plan: list[Source], seed: int) -> DataFrame:
    """(shard, number, block, round): the blocks that every output shard takes.

    Each shard draws its source counts on its own.  Over all shards the draws miss a
    source's target a little; slots beyond it are left out, and one closing shard holds
    those still missing, so that every source gets exactly its number of blocks.
    """
    total = sum(s.slots for s in plan)
    shards = -(-total // SHARD)
    chance = np.array([s.slots for s in plan]) / max(total, 1)

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                n = np.random.default_rng([seed, shard]).multinomial(min(SHARD, total - shard * SHARD), chance)
                yield pd.DataFrame({"shard": shard, "number": np.arange(len(plan)), "n": n})[n > 0]

    counts = spark.range(shards).mapInPandas(draw, "shard long, number int, n long")
    limits = spark.createDataFrame([(s.number, s.slots) for s in plan], "number int, slots long")
    upto = F.sum("n").over(Window.partitionBy("number").orderBy("shard"))
    drawn = counts.withColumn("upto", upto).join(limits, "number").select(
        "shard", "number", F.least(F.col("upto") - F.col("n"), "slots").alias("first"), F.least("upto", "slots").alias("stop")
    )
    missing = limits.join(counts.groupBy("number").agg(F.sum("n").alias("n")), "number", "left").select(
        F.lit(shards).cast("long").alias("shard"), "number", F.coalesce("n", F.lit(0)).alias("first"), F.col("slots").alias("stop")
    )
    blocks = {s.number: s.blocks for s in plan}

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard, number, first, stop in frame.itertuples(index=False):
                for at in range(first, stop, 1 << 16):
                    turn, slot = np.divmod(np.arange(at, min(stop, at + (1 << 16))), blocks[number])
                    block = np.concatenate([permute(slot[turn == t], blocks[number], hash((seed, number, int(t)))) for t in np.unique(turn)])
                    yield pd.DataFrame({"shard": shard, "number": number, "block": block, "round": turn})

    return drawn.union(missing).filter("first < stop").mapInPandas(place, "shard long, number int, block long, round long")


def pieces(rows: DataFrame) -> DataFrame:
    """One row per document and block it reaches into, with the document's words [from_word, to_word) there."""
    last = F.floor((F.col("begin") + F.col("size") - 1) / BLOCK)
    block = F.explode(F.sequence(F.floor(F.col("begin") / BLOCK), last)).alias("block")
    cut = rows.filter("size > 0").select("*", block)
    return cut.withColumns(
        {
            "from_word": F.greatest(F.col("block") * BLOCK - F.col("begin"), F.lit(0)),
            "to_word": F.least((F.col("block") + 1) * BLOCK - F.col("begin"), "size"),
        }
    )


def mix_report(docs: DataFrame, seed: int = 7) -> DataFrame:
    """What the mix takes of every row of ``docs``.

    Returns doc_id, size (words), source_size, target (words of its source that the
    mix aims at) and taken (words that the mix takes, repeats counted).  Texts that are
    null or empty have size and taken 0.  Repeated rows are laid out and taken one by one.
    """
    counts = staged(word_counts(docs), "mix-sizes")
    plan = plan_sources(counts)
    rows = staged(packed(counts, plan), "mix-layout")
    uses = draws(docs.sparkSession, plan, seed).groupBy("number", "block").agg(F.count("*").alias("uses"))
    taken = (
        pieces(rows).join(uses, ["number", "block"])
        .groupBy("doc_id", "number", "begin", "size")
        .agg(F.sum((F.col("to_word") - F.col("from_word")) * F.col("uses")).alias("taken"))
    )
    return rows.join(taken, ["doc_id", "number", "begin", "size"], "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def runs_of_words(drawn: DataFrame) -> DataFrame:
    """Unbroken runs of words from the drawn pieces of documents: blocks side by side in a shard are one run.

    ``drawn`` has doc_id, begin (which tells rows with one doc_id apart), shard, round,
    block, from_word and to_word.
    """
    taken = ["doc_id", "begin", "shard", "round"]
    # neighbouring blocks have the same difference to their rank
    run = F.col("block") - F.row_number().over(Window.partitionBy(*taken).orderBy("block"))
    return drawn.withColumn("run", run).groupBy(*taken, "run").agg(F.min("from_word").alias("from_word"), F.max("to_word").alias("to_word"))


def in_shards(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix as documents: the columns of ``docs`` and ``output_shard``, whose contents the draws decide.

    Each row is an unbroken run of words of one document, as long as the blocks that its
    shard drew allow; a whole document keeps its text unchanged.  ``doc_id`` repeats for
    documents that are cut or taken more than once.  Rows without a doc_id and different
    texts with one doc_id are taken on their own; equal rows are taken alike.  Documents
    without words have nothing to take.
    """
    columns, spark = docs.columns, docs.sparkSession
    # doc_ids can be missing or stand for several texts
    key = F.concat_ws(":", F.col("doc_id"), F.hex(F.xxhash64("text")))
    counts = staged(word_counts(docs.select(key.alias("doc_id"), "source", "text")), "mix-sizes")
    plan = plan_sources(counts)
    # equal rows share one layout, so that each joins its own words once
    drawn = pieces(packed(counts.dropDuplicates(["doc_id"]), plan)).join(draws(spark, plan, seed), ["number", "block"])
    span = F.struct("shard", "from_word", "to_word")
    taken = runs_of_words(drawn).groupBy(F.col("doc_id").alias("taken_id")).agg(F.sort_array(F.collect_list(span)).alias("spans"))
    rest = F.struct(*(F.col(f"`{c}`") for c in columns if c != "text")).alias("rest")
    joined = docs.select("text", key.alias("key"), rest).join(taken, F.col("key") == F.col("taken_id")).select("text", "spans", "rest")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            texts = Texts.of(batch.column("text"))
            words = texts.words()[0]
            out, of, shards = [], [], []
            for row, spans in enumerate(batch.column("spans").to_pylist()):
                begin, end = texts.starts[row], texts.starts[row + 1]
                at = words[slice(*np.searchsorted(words, [begin, end]))]
                for span in spans:
                    a, b = span["from_word"], span["to_word"]
                    out.append(texts.data[at[a] if a else begin : at[b] if b < len(at) else end].tobytes().decode())
                    of.append(row)
                    shards.append(span["shard"])
            yield pa.RecordBatch.from_arrays([batch.column("rest").take(pa.array(of, pa.int64())), pa.array(out, pa.string()), pa.array(shards, pa.int64())], ["rest", "text", "shard"])

    cleaned = joined.mapInArrow(cut, f"rest {dict(joined.dtypes)['rest']}, text string, shard long")
    own = {c: F.col("text") if c == "text" else F.length("text").cast(dict(docs.dtypes)[c]) if c == "n_chars" else F.col(f"rest.`{c}`") for c in columns}
    return cleaned.select(*(column.alias(c) for c, column in own.items()), F.col("shard").alias("output_shard"))


def mixed(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The documents of :func:`in_shards`, without the shard."""
    return in_shards(docs, seed).select(*(f"`{c}`" for c in docs.columns))
