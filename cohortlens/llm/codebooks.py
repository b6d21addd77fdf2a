"""Compress vectors to a few bytes each with codebooks that are fitted to all vectors.

A vector is cut into ``PARTS`` equal parts, and each part is replaced by the number of its
nearest codebook entry.  Codebooks start from the first vectors and are refined by rounds
of assigning every part and averaging the parts of each entry.

The entries of a codebook lie in a geometric near-neighbour access tree (:class:`Node`).
It keeps, for each pair of split point and child, the range of distances between them, so
the distances from a part to the split points rule out whole children.  Vectors are scaled
to integers.  Squared distances are exact, and the roots used for ruling out are rounded
so that no entry as near as the best one is lost; ties go to the lower entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import staged

#: Steps of a component per unit, parts of a vector, entries of a codebook, and rounds of refining.
STEPS, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
#: Split points of a node, and the most entries that are compared without splitting.
DEGREE, LEAF = 8, 12
#: Components must stay below this size, so that squared distances are exact in 64-bit floats.
LARGEST = 1 << 20
#: More than the error of a root or a sum of roots, relative to its size.
_SLACK = 1e-12


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of ``a`` and of ``b``, which hold whole numbers."""
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


@dataclass
class Best:
    """The nearest entry found so far for each query: its squared distance and number."""

    distance: np.ndarray
    entry: np.ndarray

    def offer(self, rows: np.ndarray, distances: np.ndarray, entries: np.ndarray) -> None:
        """Take the nearest of ``entries`` (ascending) for ``rows`` where it beats the best or ties with a lower number."""
        at = distances.argmin(axis=1)
        distance, entry = distances[np.arange(len(rows)), at], entries[at]
        old, number = self.distance[rows], self.entry[rows]
        better = (distance < old) | ((distance == old) & (entry < number))
        self.distance[rows[better]], self.entry[rows[better]] = distance[better], entry[better]


class Node:
    """Entries below one node: split points, and each one's child with the entries nearest to it.

    ``low[i, j]`` and ``high[i, j]`` bound the distances from split point i to everything in child j.
    """

    def __init__(self, points: np.ndarray, entries: np.ndarray):
        self.entries, self.points, self.children = entries, points[entries], []
        distinct = np.sort(np.unique(self.points, axis=0, return_index=True)[1])
        if len(entries) <= LEAF or len(distinct) <= DEGREE:
            return
        # spread the split points out: each is the entry farthest from those before it
        splits, away = [distinct[0]], np.full(len(entries), np.inf)
        for _ in range(DEGREE - 1):
            away = np.minimum(away, squared(self.points, self.points[splits[-1:]])[:, 0])
            splits.append(int(away.argmax()))
        splits = np.sort(splits)
        apart = squared(self.points[splits], self.points)
        owner = apart.argmin(axis=0)
        members = [np.flatnonzero(owner == j) for j in range(DEGREE)]
        roots = np.sqrt(apart)
        self.low = np.array([[roots[i, m].min() for m in members] for i in range(DEGREE)]) * (1 - _SLACK)
        self.high = np.array([[roots[i, m].max() for m in members] for i in range(DEGREE)]) * (1 + _SLACK)
        self.entries, self.points = entries[splits], self.points[splits]
        self.children = [Node(points, entries[m]) for m in members]

    def search(self, queries: np.ndarray, rows: np.ndarray, best: Best) -> None:
        """Offer every entry below this node that may be the nearest of ``queries[rows]``."""
        distances = squared(queries[rows], self.points)
        best.offer(rows, distances, self.entries)
        if not self.children:
            return
        roots = np.sqrt(distances)
        slack = _SLACK * (roots.max(axis=1) + self.high.max())
        nearest_first = np.argsort(distances.mean(axis=0))
        for j in nearest_first:
            radius = np.sqrt(best.distance[rows]) * (1 + _SLACK) + slack
            # strictly out of reach only: an entry exactly as near may have a lower number
            out = ((roots - self.high[:, j] > radius[:, None]) | (self.low[:, j] - roots > radius[:, None])).any(axis=1)
            if not out.all():
                self.children[j].search(queries, rows[~out], best)


def assign(parts: np.ndarray, tree: Node) -> Best:
    """The nearest entry of ``tree`` for each row of ``parts``."""
    best = Best(np.full(len(parts), np.inf), np.full(len(parts), np.iinfo(np.int64).max))
    tree.search(parts, np.arange(len(parts)), best)
    return best


def _table(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a table of floats."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def scaled(vectors: DataFrame, column: str) -> DataFrame:
    """(vec_id, label, v): vectors in whole steps, rounded down.

    Null vectors and those with null, non-finite or huge components are left out.
    """
    largest = LARGEST / STEPS
    fine = F.forall(column, lambda x: x.isNotNull() & F.coalesce(F.abs(x) < largest, F.lit(False)))
    steps = F.transform(column, lambda x: F.floor(x.cast("double") * STEPS).cast("int"))
    return vectors.filter(F.col(column).isNotNull() & fine).select("vec_id", "label", steps.alias("v"))


def refine(table: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with every entry in use replaced by the rounded-down mean of the parts nearest to it.

    Tasks add up their parts, so at most one row per entry reaches the driver.
    """
    count, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Node(book, np.arange(entries)) for book in books]
        sums, uses = np.zeros((count, entries, width), np.int64), np.zeros((count, entries), np.int64)
        for batch in batches:
            rows = _table(batch.column("v"))
            for k, tree in enumerate(trees):
                part = rows[:, k * width : (k + 1) * width]
                nearest = assign(part, tree).entry
                np.add.at(sums[k], nearest, part.astype(np.int64))
                uses[k] += np.bincount(nearest, minlength=entries)
        k, entry = np.nonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(k * entries + entry), pa.array(uses[k, entry]), pa.array(list(sums[k, entry]), pa.list_(pa.int64()))], ["entry", "uses", "sums"])

    found = table.select("v").mapInArrow(add_up, "entry long, uses long, sums array<long>")
    totals = found.groupBy("entry").agg(F.sum("uses").alias("uses"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)))
    books = books.copy()
    for entry, uses, *sums in totals.collect():
        books[divmod(entry, entries)] = [s // uses for s in sums]
    return books


def fit(table: DataFrame) -> np.ndarray:
    """The codebooks of a table of :func:`scaled` vectors: parts x entries x components."""
    first = table.orderBy(F.asc_nulls_last("vec_id"), "v").select("v").limit(ENTRIES).collect()
    books = np.stack(np.split(np.array([row.v for row in first], dtype=np.float64), PARTS, axis=1))
    for _ in range(ROUNDS):
        books = refine(table, books)
    return books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between."""
    return sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()


def compress(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every vector, and the codebooks that decode them.

    ``code`` has a byte per part, and ``error`` is the squared distance between the
    vector and what its code stands for, in steps.  :func:`scaled` tells which vectors take
    no part.  All others must have the same number of components, a multiple of ``PARTS``.
    With fewer than ``ENTRIES`` vectors each is an entry.  Repeated rows are coded each
    time; rows without a vec_id come last when codebooks start.
    """
    table = staged(scaled(vectors, column), "scaled-vectors")
    if table.isEmpty():
        return table.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.empty((PARTS, 0, 0))
    books = fit(table)
    kind = table.schema["label"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Node(book, np.arange(len(book))) for book in books]
        for batch in batches:
            found = [assign(part, tree) for part, tree in zip(np.split(_table(batch.column("v")), PARTS, axis=1), trees)]
            codes = np.stack([best.entry for best in found], axis=1).astype(np.uint8)
            error = sum(best.distance for best in found).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["vec_id", "label", "code", "error"])

    return table.mapInArrow(encode, f"vec_id long, label {kind}, code binary, error long"), books
