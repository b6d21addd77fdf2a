"""Token sequences in training order, as binary shards of fixed-stride records.

Documents are encoded, laid end to end and cut into sequences of equal length.  A
keyed permutation gives every sequence a global slot, which is its place in training.
Shard s holds the slots from ``s * per_shard`` on, each at a fixed offset, so a trainer
reads shards from front to back and resumes at any slot by seeking
(:func:`read_sequences`).
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from cohortlens.llm.bpe import default_vocabulary, vocabulary
from cohortlens.llm.permutation import permute
from cohortlens.llm.staging import staged
from cohortlens.llm.words import text_chunks
from cohortlens.sources.storage import new_run_dir

#: Tokens of a sequence and sequences of a shard (64 MiB at two bytes a token).
LENGTH, PER_SHARD = 1024, 32_768
END_TOKEN = "<|endoftext|>"


def token_type(vocabulary_path: str) -> np.dtype:
    """Two bytes a token where all ids fit, else four."""
    return np.dtype("<u2" if len(vocabulary(vocabulary_path).tokens()) <= 1 << 16 else "<u4")


def sequences(docs: DataFrame, vocabulary_path: str, length: int) -> DataFrame:
    """(part, place, first_doc, n_tokens, tokens): the sequences of every input partition.

    Every document is followed by the end token; the last sequence of a partition is
    filled up with it.  ``first_doc`` is the document that a sequence starts in.  ``tokens``
    is compressed, as it is stored and shuffled before the shards are written.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, kind = vocabulary(vocabulary_path), token_type(vocabulary_path)
        end = np.int32(words.special[END_TOKEN]).tobytes()
        pack_record = ZstdCompressor(level=6).compress
        part, place = TaskContext.get().partitionId(), 0
        rest, rest_doc = np.empty(0, dtype=kind), None

        def rows(tokens: np.ndarray, first: list, filled: list[int]) -> pa.RecordBatch:
            n = len(first)
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * n, pa.int32()), pa.array(range(place, place + n), pa.int64()), pa.array(first, pa.int64()), pa.array(filled, pa.int32()), pa.array([pack_record(t.tobytes()) for t in tokens.reshape(n, length)], pa.binary())],
                ["part", "place", "first_doc", "n_tokens", "tokens"],
            )

        for batch in text_chunks(batches, max_bytes=1 << 20):
            ids = [i + end for i in words.encode([text or "" for text in batch.column("text").to_pylist()])]
            stops = len(rest) + np.cumsum([len(i) // 4 for i in ids])
            stream = np.concatenate([rest, np.frombuffer(b"".join(ids), dtype=np.int32).astype(kind)])
            n = len(stream) // length
            docs_here = [rest_doc, *batch.column("doc_id").to_pylist()]
            begins = np.concatenate([[0], [len(rest)], stops[:-1]])
            owner = np.searchsorted(begins, np.arange(n + 1) * length, side="right") - 1
            if n:
                yield rows(stream[: n * length], [docs_here[i] for i in owner[:n]], [length] * n)
            place += n
            rest, rest_doc = stream[n * length :], docs_here[owner[n]]
        if len(rest):
            filler = np.full(length - len(rest), words.special[END_TOKEN], dtype=kind)
            yield rows(np.concatenate([rest, filler]), [rest_doc], [len(rest)])

    return docs.select("doc_id", "text").mapInArrow(pack, "part int, place long, first_doc long, n_tokens int, tokens binary")


def write_shards(docs: DataFrame, path: str | None = None, vocabulary_path: str | None = None, length: int = LENGTH, per_shard: int = PER_SHARD, key: int = 11) -> DataFrame:
    """Write the training shards of ``docs`` and return one row per sequence.

    Columns: slot, shard, path, offset (bytes), first_doc, n_tokens (without filling) and
    crc32 of the record.  ``path`` is a folder that all executors reach; the default is a
    new one under the shared folder.  ``key`` chooses the order.  Null and empty texts
    leave an end token only.  Tasks write a shard under a name of their own and then
    rename it, so a repeated task leaves the same files.
    """
    vocabulary_path = vocabulary_path or default_vocabulary()
    path = path or new_run_dir(docs.sparkSession, "token-shards")
    cut = staged(sequences(docs, vocabulary_path, length), "sequences")
    parts = cut.groupBy("part").agg(F.count("*").alias("n"))
    total = cut.count()
    before = parts.select(F.col("part").alias("of"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    @F.pandas_udf("long")
    def slot_of(place: pd.Series) -> pd.Series:
        return pd.Series(permute(place.to_numpy(), total, key))

    # one small row per input task, far fewer than the tasks' own descriptions; joined without moving the sequences
    placed = cut.join(F.broadcast(before), F.col("part") == F.col("of")).withColumn("slot", slot_of(F.col("before") + F.col("place")))
    shards = max(1, -(-total // per_shard))
    ranges = placed.select("slot", "first_doc", "n_tokens", "tokens").repartitionById(shards, F.floor(F.col("slot") / per_shard).cast("int"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        out = shard = None
        own, unpack_record = f"{TaskContext.get().taskAttemptId()}", ZstdDecompressor().decompress

        def close() -> None:
            out.close()
            store.move(f"{folder}/.{shard:06d}.{own}", f"{folder}/{shard:06d}.bin")

        for batch in batches:
            slots = batch.column("slot").to_numpy()
            checks = []
            for slot, record in zip(slots.tolist(), batch.column("tokens")):
                if slot // per_shard != shard:
                    if out:
                        close()
                    shard = slot // per_shard
                    out = store.open_output_stream(f"{folder}/.{shard:06d}.{own}")
                data = unpack_record(record.as_buffer())
                out.write(data)
                checks.append(crc32(data))
            stride = len(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column("slot"), pa.array(slots // per_shard, pa.int64()), pa.array([f"{path}/{s:06d}.bin" for s in slots // per_shard]), pa.array(slots % per_shard * stride), batch.column("first_doc"), batch.column("n_tokens"), pa.array(checks, pa.int64())],
                ["slot", "shard", "path", "offset", "first_doc", "n_tokens", "crc32"],
            )
        if out:
            close()

    index = ranges.sortWithinPartitions("slot").mapInArrow(write, "slot long, shard long, path string, offset long, first_doc long, n_tokens int, crc32 long")
    return staged(index, "token-shards-index")


def read_sequences(path: str, slot: int, count: int, length: int = LENGTH, per_shard: int = PER_SHARD, kind: str = "<u2") -> Iterator[np.ndarray]:
    """The sequences from ``slot`` on, read by seeking to the first of them."""
    store, folder = fs.FileSystem.from_uri(path)
    stride = length * np.dtype(kind).itemsize
    while count > 0:
        with store.open_input_file(f"{folder}/{slot // per_shard:06d}.bin") as shard:
            shard.seek(slot % per_shard * stride)
            for _ in range(min(count, per_shard - slot % per_shard)):
                record = shard.read(stride)
                if not record:
                    return
                yield np.frombuffer(record, dtype=kind)
                slot, count = slot + 1, count - 1
