"""Tables that are replaced by version, and numbered lines of files that are read in splits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.sources.files import read_batch_file_lines
from cohortlens.sources.versions import current_version, read_version, unused_folders, write_version
from tests.helpers import rows_of


def test_a_write_that_stops_halfway_leaves_the_previous_version(spark, tmp_path):
    path = f"{tmp_path}/table"
    write_version(spark.range(5), path)
    broken = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") == 990, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_version(broken, path)
    assert rows_of(read_version(spark, path)) == [(i,) for i in range(5)]
    write_version(spark.range(2), path, note={"reached": 7})
    assert rows_of(read_version(spark, path)) == [(0,), (1,)]
    assert current_version(spark, path).note == {"reached": 7}
    first = current_version(spark, path, 1)
    assert rows_of(read_version(spark, path, first)) == [(i,) for i in range(5)]
    assert unused_folders(spark, path) == []
    assert unused_folders(spark, path, keep=1) == [f"{path}/data/{first.folders[0]}"]


def test_replaced_partitions_share_the_others(spark, tmp_path):
    path = f"{tmp_path}/table"
    days = [(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 2)), (3, None)]
    whole = write_version(spark.createDataFrame(days, "n int, day date"), path, "day")
    write_version(spark.createDataFrame([(4, dt.date(2025, 1, 2)), (5, dt.date(9999, 12, 31))], "n int, day date"), path, "day", based_on=whole)
    assert rows_of(read_version(spark, path)) == [(1, dt.date(2025, 1, 1)), (3, None), (4, dt.date(2025, 1, 2)), (5, dt.date(9999, 12, 31))]
    assert rows_of(read_version(spark, path, partitions=[None, dt.date(2025, 1, 2)]), "n") == [(3,), (4,)]
    assert rows_of(read_version(spark, path, whole), "n") == [(1,), (2,), (3,)]


def test_empty_and_missing_tables(spark, tmp_path):
    assert current_version(spark, f"{tmp_path}/none") is None
    with pytest.raises(FileNotFoundError):
        read_version(spark, f"{tmp_path}/none")
    write_version(spark.createDataFrame([], "n int, day date"), f"{tmp_path}/empty", "day")
    assert read_version(spark, f"{tmp_path}/empty").dtypes == [("n", "int"), ("day", "date")]
    assert read_version(spark, f"{tmp_path}/empty").count() == 0


def test_lines_of_a_file_read_by_several_tasks_keep_their_numbers(spark, tmp_path):
    lines = [f"{i},{'x' * (i * 37 % 90)}" if i % 5 else "" for i in range(3000)] + ["last\r"]
    (tmp_path / "large.csv").write_text("\n".join(lines), newline="")
    (tmp_path / "small.csv").write_text("one\n\ntwo\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        got = rows_of(read_batch_file_lines(spark, str(tmp_path)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [("large.csv", i, line) for i, line in enumerate(lines, 1)] + [("small.csv", 1, "one"), ("small.csv", 2, ""), ("small.csv", 3, "two")]
