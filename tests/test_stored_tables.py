"""Tests for read consistency of versioned tables after committed, repeated and interrupted writes."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from clinicatlas.sources.scratch import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    materialize,
)
from clinicatlas.sources.stored import (
    DailyTable,
    KeyedTable,
    SnapshotTable,
    VersionedTable,
    publish,
)
from clinicatlas.streaming.runner import BatchLog
from tests.helpers import make_df, collect_sorted_tuples
from tests.odd_tables import TEXTS


def simulate_interrupted_write(table: VersionedTable, df) -> int:
    """Write an uncommitted version (data files without a _SUCCESS marker) and return its number."""
    version = table.next_version()
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.partitionBy(*table.partition_by).parquet(table.folder(version))
    return version


def test_snapshot_readers_ignore_failed_and_uncommitted_writes(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.write(spark.range(2))
    snapshot_df = table.read()
    uncommitted_version = simulate_interrupted_write(table, spark.range(5))
    with pytest.raises(SparkRuntimeException):
        table.write(spark.range(5).filter(F.assert_true(F.col("id") < 4).isNull()))
    assert table.read().count() == 2
    with pytest.raises(FileNotFoundError):
        table.read(uncommitted_version)

    table.write(spark.range(3))
    assert (
        snapshot_df.count(),
        SnapshotTable(spark, str(tmp_path)).read().count(),
    ) == (2, 3)


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete table"):
        SnapshotTable(spark, str(tmp_path / "absent")).read()


def test_daily_table_overwrites_only_written_partitions(spark, tmp_path):
    day1, day2 = date(2026, 3, 1), date(2026, 3, 2)
    table = DailyTable(spark, str(tmp_path))
    table.write(make_df(spark, "day date, n int", [(day1, 1), (day2, 2), (day2, 3)]))
    simulate_interrupted_write(table, make_df(spark, "day date, n int", [(day1, 9)]))
    table.write(make_df(spark, "day date, n int", [(day2, 4)]))
    assert collect_sorted_tuples(table.read()) == [(day1, 1), (day2, 4)]


def test_keyed_table_upsert_replaces_all_rows_per_key_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    for rows in (
        [("a", 1), ("a", 2), (None, 3)],
        [("a", 4), ("b", 5)],
        [(None, 6)],
        [("b", 7)],
    ):
        table.upsert(make_df(spark, "key string, n int", rows))
    assert collect_sorted_tuples(table.read()) == [(None, 6), ("a", 4), ("b", 7)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "version=4",
        "version=5",
    }


def test_small_upserts_do_not_rewrite_a_large_keyed_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    for row_count in (50_000, 1, 1):
        table.upsert(spark.range(row_count, numPartitions=1))
    assert table.versions() == [1, 2, 3] and table.read().count() == 50_000


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    simulate_interrupted_write(log, spark.range(1))
    for batch_id in (0, 0, 1, 1):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_tuples(log.read()) == [(0,), (1,)]
    with pytest.raises(ValueError, match="lost its checkpoint"):
        log.append(spark.range(1), 0)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip(spark, tmp_path, file_format):
    texts = [None, *TEXTS, '"', '""', "\x00", '\x00"', "\r", "\n", "x" * 2_000_000]
    df = make_df(
        spark,
        "first string, n int, last string",
        [(text, n, text) for n, text in enumerate(texts)],
    )
    assert collect_sorted_tuples(
        publish(df, str(tmp_path), file_format=file_format)
    ) == collect_sorted_tuples(df)


def test_materialize_writes_to_shared_folder(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in paths
    )


def test_shared_folder_must_be_configured_on_cluster():
    def make_cluster_session(**conf: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_folder(
            make_cluster_session(**{SHARED_FOLDER_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_cluster_session())
