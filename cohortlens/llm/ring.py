"""Shards from a consistent-hash ring with bounded loads.

Every shard stands at many points of a ring (its virtual nodes), and a document belongs
to the first point clockwise from its own.  A shard takes no more than its capacity;
documents that find it full continue clockwise to the next shard with room.  Balance is
then guaranteed, and a change of the number of shards still moves few documents.

The ring is cut into ``CELLS`` equal cells.  Only the number of documents per cell
decides which shards a cell fills, so the walk round the ring handles ``CELLS`` numbers
whatever the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS, NODES = 4096, 64


def ring_points(spark, shards: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    node = F.xxhash64(F.lit("node"), F.floor(F.col("id") / NODES), F.col("id") % NODES)
    rows = spark.range(shards * NODES).select(F.pmod(node, F.lit(CELLS)).alias("cell"), node.alias("node"), F.floor(F.col("id") / NODES).alias("shard"))
    return [(r.cell, r.shard) for r in sorted(rows.collect())]


def fill(counts: dict[int, int], points: list[tuple[int, int]], room: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Walk the cells clockwise and yield (cell, first, stop, shard, slot).

    The documents ranked ``first`` to ``stop`` - 1 in the cell go to ``shard``, into the
    slots from ``slot`` on.
    """
    used = [0] * len(room)
    cells = [cell for cell, _ in points]
    for cell in sorted(counts):
        first, at = 0, bisect_left(cells, cell)
        while first < counts[cell]:
            shard = points[at % len(points)][1]
            n = min(counts[cell] - first, room[shard] - used[shard])
            if n:
                yield cell, first, first + n, shard, used[shard]
                used[shard] += n
                first += n
            at += 1


def assign_shards(docs: DataFrame, shards: int = 8, slack: float = 0.0, tie_breaks: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the columns shard (from 0) and slot (gapless from 0 within its shard).

    A shard holds at most (1 + ``slack``) times its even share of the rows.  With a slack
    of 0 the numbers of rows differ by one at most; a larger slack moves fewer rows when
    the number of shards changes.  Rows that share a doc_id, or have none, stand at the
    same point of the ring, in order of the columns ``tie_breaks``.
    """
    key = F.xxhash64("doc_id")
    placed = docs.withColumns({"_cell": F.pmod(key, F.lit(CELLS)).cast("int"), "_key": key})
    counts = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}
    total = sum(counts.values())
    room = [int((total // shards + (i < total % shards)) * (1 + slack)) for i in range(shards)]
    plan = list(fill(counts, ring_points(docs.sparkSession, shards), room))
    spans = docs.sparkSession.createDataFrame(plan, "of int, first long, stop long, shard int, base long")
    order = Window.partitionBy("_cell").orderBy("_key", *tie_breaks)
    ranked = placed.withColumn("_rank", F.row_number().over(order) - 1)
    inside = (F.col("_cell") == F.col("of")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("stop"))
    return ranked.join(spans, inside).select(*docs.columns, "shard", (F.col("base") + F.col("_rank") - F.col("first")).alias("slot"))


def shard_report(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Where every document goes: doc_id, size (UTF-8 bytes and one), text_crc32, shard and slot.

    A null text counts as empty.  Texts are reduced to these figures before rows move.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(narrow, shards, tie_breaks=("text_crc32", "size"))
