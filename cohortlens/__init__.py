"""cohortlens: growth, retention and engagement analytics for loyalty-programme event logs.

Every metric is a lazy ``DataFrame -> DataFrame`` function made of built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and
plans partial (map-side) aggregation before each shuffle.

Sub-packages:

* ``functions``  - column expressions (UTC dates, periods, event classes, CSV fields)
* ``sources``    - readers for the raw tables, the CSV line parser and table storage
* ``operators``  - the metrics, checks, load audits and models themselves
* ``plans``      - runnable jobs of ``(spark, tables_dir)`` that read the stored tables
* ``streaming``  - Structured Streaming versions of ingestion and the live metrics
* ``tuning``     - session settings sized to the input (partitions, skew, state store)
"""

__version__ = "0.1.0"
