"""Runnable jobs: each takes ``(spark, tables_dir)``, reads the stored tables and returns a DataFrame.

``tables_dir`` is the folder holding ``miles_events.parquet``, ``event_lines.parquet``
and ``load_log.parquet``.  Jobs that publish tables write them under a fresh run
folder inside the cluster's shared folder (``spark.checkpoint.dir``).
"""
