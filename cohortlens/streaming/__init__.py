"""Structured Streaming jobs: continuous ingestion and live metrics.

Each job reads a landing folder of arriving files, keeps its progress and state
in a checkpoint folder and writes to a sink folder.  Run a job with the default
``trigger={"availableNow": True}`` to process what has landed and stop (a
scheduled incremental run), or with ``{"processingTime": "1 minute"}`` to keep
it running.  Restarting with the same checkpoint resumes where it stopped.

Distinct counts keep one state entry per member-day (or member) with no
watermark, because late rows of any age must still count.  On a cluster, use
the RocksDB state store so that state lives on executor disk instead of the
JVM heap:
``spark.sql.streaming.stateStore.providerClass =
org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``.
"""
