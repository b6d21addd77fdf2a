"""Quality rules whose limits follow the corpus: outlier bounds per language and source.

Fixed cutoffs treat every language and site alike.  Here each text's measures
are compared with the bulk of its own group instead:

1. Measure every text once (:func:`measure`).
2. Sketch each measure per language and source as counts of logarithmic buckets.
   Sketches merge by adding counts, so small groups fall back to their
   language's merged sketch and the result doesn't depend on task order.
3. Read quartiles from the sketches and set bounds ``SPREADS`` interquartile
   ranges outside them (:func:`bounds`).
4. Join the bounds to the measures and judge each text (:func:`judge`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.staging import staged
from cohortlens.llm.words import Texts, text_chunks, windows

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Each measure as a ratio of two counts, with the least spread that its bounds allow for; without it a
#: group of nearly equal texts would reject ordinary variation.
MEASURES = {
    "word_length": ("word_chars", "n_words", 0.5),
    "symbol_share": ("n_symbols", "n_words", 0.03),
    "duplicate_line_share": ("n_dup_lines", "n_lines", 0.1),
    "repeat_share": ("n_repeat_words", "n_words", 0.1),
}
#: Measures that can be too low as well as too high.
TWO_SIDED = {"word_length"}
#: Interquartile ranges between a quartile and its bound.
SPREADS = 3.0
#: Groups with fewer texts use their language's merged sketch.
LEAST_ROWS = 100
#: Width of a sketch bucket relative to its values, and the smallest value told from zero.
ACCURACY, SMALLEST = 0.02, 0.001

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
_SYMBOL_BYTES = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), dtype=np.uint8))
_NEWLINE = np.arange(256) == 0x0A


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text of an Arrow string column; null counts as empty."""
    texts = Texts.of(column)
    start, end = texts.words()
    rows = texts.row_of(start)
    n = len(texts)
    in_word = np.zeros(len(texts.data) + 1, dtype=np.int8)
    in_word[start] += 1
    in_word[end] -= 1
    chars = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool) & ((texts.data & 0xC0) != 0x80)

    line_start, line_end = texts.spans(~_NEWLINE[texts.data])
    filled = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    line_rows = texts.row_of(line_start)
    salt = np.uint64(0x9E3779B97F4A7C15)
    lines = texts.hashes(line_start, line_end) + line_rows.astype(np.uint64) * salt
    firsts = np.unique(lines, return_index=True)[1]
    n_lines = np.bincount(line_rows, minlength=n)

    grams, first = windows(texts.hashes(start, end), rows, 3)
    _, which, times = np.unique(grams + rows[first].astype(np.uint64) * salt, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(start), dtype=bool)
    again = first[times[which] > 1]
    for i in range(3):
        repeated[again + i] = True
    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": texts.counts(chars),
        "n_symbols": texts.counts(_SYMBOL_BYTES[texts.data]),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(line_rows[firsts], minlength=n),
        "n_repeat_words": np.bincount(rows[repeated], minlength=n),
    }


def measure(docs: DataFrame) -> DataFrame:
    """Counts per document: doc_id, lang, source and

    - ``n_words``, ``word_chars``: words between white space and their code points
    - ``n_symbols``: characters of ``SYMBOLS``
    - ``n_lines``, ``n_dup_lines``: lines holding a word, and those equal to an earlier one
    - ``n_repeat_words``: words in three-word windows that the text holds twice or more

    A null or empty text has zero for all of them; repeated rows stay.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            counts = text_counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "lang", "source")), *(pa.array(counts[c], pa.int64()) for c in _COUNTS)],
                ["doc_id", "lang", "source", *_COUNTS],
            )

    narrow = docs.select("doc_id", "lang", "source", "text")
    kinds = dict(narrow.dtypes)
    schema = ", ".join([f"{c} {kinds[c]}" for c in ("doc_id", "lang", "source")] + [f"{c} long" for c in _COUNTS])
    return narrow.mapInArrow(count, schema)


def _measures(counts: DataFrame) -> DataFrame:
    return counts.withColumns({name: F.coalesce(F.try_divide(part, whole), F.lit(0.0)) for name, (part, whole, _) in MEASURES.items()})


def sketch(counts: DataFrame) -> DataFrame:
    """Bucket counts per (lang, source, measure): a quantile sketch that merges by adding counts."""
    each = _measures(counts.filter("n_words > 0")).select(
        "lang", "source", F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES))).alias("m")
    )
    step = np.log1p(ACCURACY)
    bucket = F.when(F.col("m.value") > SMALLEST, F.ceil(F.log(F.col("m.value") / SMALLEST) / F.lit(step))).otherwise(0)
    return each.groupBy("lang", "source", "m.measure", bucket.cast("int").alias("bucket")).agg(F.count("*").alias("n"))


def _quartiles(buckets: DataFrame, *keys: str) -> DataFrame:
    """Lower and upper quartile and row count per group of bucket counts."""
    merged = buckets.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "measure")
    ranked = merged.withColumns(
        {"upto": F.sum("n").over(group.orderBy("bucket")), "rows": F.sum("n").over(group)}
    )
    value = F.when(F.col("bucket") > 0, SMALLEST * F.pow(F.lit(1 + ACCURACY), F.col("bucket"))).otherwise(0.0)
    return ranked.groupBy(*keys, "measure").agg(
        F.min(F.when(F.col("upto") >= 0.25 * F.col("rows"), value)).alias("low"),
        F.min(F.when(F.col("upto") >= 0.75 * F.col("rows"), value)).alias("high"),
        F.first("rows").alias("rows"),
    )


def bounds(buckets: DataFrame) -> DataFrame:
    """Bounds of every measure, as one row per language and source with columns ``min_*`` and ``max_*``."""
    own = _quartiles(buckets, "lang", "source").alias("own")
    wide = _quartiles(buckets, "lang").alias("wide")
    joined = own.join(wide, F.col("own.lang").eqNullSafe(F.col("wide.lang")) & (F.col("own.measure") == F.col("wide.measure")))
    pick = lambda c: F.when(F.col("own.rows") >= LEAST_ROWS, F.col(f"own.{c}")).otherwise(F.col(f"wide.{c}"))
    chosen = joined.select("own.lang", "own.source", "own.measure", pick("low").alias("low"), pick("high").alias("high"))
    of = lambda m, c: F.max(F.when(F.col("measure") == m, F.col(c)))
    limits = []
    for m, (_, _, least) in MEASURES.items():
        room = SPREADS * F.greatest(of(m, "high") - of(m, "low"), F.lit(least))
        limits += [(of(m, "high") + room).alias(f"max_{m}")]
        limits += [(of(m, "low") - room).alias(f"min_{m}")] if m in TWO_SIDED else []
    return chosen.groupBy("lang", "source").agg(*limits)


def judge(docs: DataFrame) -> DataFrame:
    """Judge every document by the base rules and by its group's bounds.

    Returns one row per input row: doc_id, the counts of :func:`measure`,
    ``base_failed`` (fewer than 50 words, or more than half of them in repeated
    windows) and ``kept``.  Null languages and sources form groups of their own.
    The measures are stored once, because the bounds and the verdict both read
    them; texts are read a single time.
    """
    counts = staged(measure(docs), "quality-measures")
    limits = bounds(sketch(counts)).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    judged = _measures(counts).join(
        limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left"
    )
    inside = F.lit(True)
    for m in MEASURES:
        inside &= F.col(m) <= F.col(f"max_{m}")
        if m in TWO_SIDED:
            inside &= F.col(m) >= F.col(f"min_{m}")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *_COUNTS, failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(False))).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that :func:`judge` keeps, with their columns unchanged."""
    good = judge(docs).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(good, docs["doc_id"] == good["kept_id"], "left_semi")
