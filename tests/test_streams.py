"""Tests that streaming results match batch results regardless of row order, batching, duplicates and failures."""

import time
from collections import defaultdict
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from clinicatlas import streaming
from clinicatlas.sources.stored import VersionedTable
from clinicatlas.streaming.runner import KeyHistory
from tests.helpers import (
    JOBS,
    SQL_STATEMENT_PATHS,
    assert_matches_reference_sql,
    noon_plus,
    append_input_files,
    make_df,
    run_checks_in_parallel,
    load,
    make_results_page,
    fail_before_write,
    collect_sorted_tuples,
)
from tests.plain import ReferenceJobs, assert_matches_reference

# Each stream's input tables, and the last table that it writes in a micro-batch.
STREAMS = {
    "stream_listing_ingest": (["search_pages"], "rejects"),
    "stream_daily_archive": (["search_pages"], "archive"),
    "stream_enriched_facilities": (["search_pages", "detail_pages"], "facilities"),
    "stream_work_status": (["search_attempts"], "statuses"),
    "stream_outcome_windows": (["search_attempts"], "windows"),
    "stream_facility_master": (["facility_records"], "facilities"),
    "stream_collector_sessions": (["log_lines"], "sessions"),
}


@pytest.fixture(scope="module")
def interrupted_streams(request, spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def check_stream(name: str) -> None:
        input_tables, last_output_table = STREAMS[name]
        input_dir = root / name / "in"
        options = {"output_dir": str(root / name), "files_per_batch": 1}
        rows_by_table = {table: load(odd_dir, table) for table in input_tables}
        for table_rows in rows_by_table.values():
            Random(2).shuffle(table_rows)

        def append_chunk(chunk_index: int) -> str:
            return append_input_files(
                input_dir,
                **{
                    table: table_rows[chunk_index::3]
                    for table, table_rows in rows_by_table.items()
                },
            )

        assert not JOBS[name](spark, append_chunk(0), **options).isEmpty()
        with fail_before_write(last_output_table, below=root / name):
            JOBS[name](spark, append_chunk(1), **options)
        if name in SQL_STATEMENT_PATHS:
            assert_matches_reference_sql(spark, name, append_chunk(2), **options)
        else:
            assert_matches_reference(
                spark, name, ReferenceJobs(append_chunk(2)), **options
            )

    return run_checks_in_parallel(request, check_stream)


def test_facility_master_handles_nulls_ties_and_late_duplicates(spark, tmp_path):
    def append_and_run(*rows: tuple) -> list[tuple]:
        records = [
            dict(zip(("record_id", "name", "address", "saved_at", "practice"), row))
            for row in rows
        ]
        result_df = streaming.stream_facility_master(
            spark,
            append_input_files(tmp_path / "in", facility_records=records),
            tmp_path,
        )
        return collect_sorted_tuples(
            result_df,
            "record_id",
            "name",
            "address",
            "practice",
            "first_seen",
            "last_seen",
            "sightings",
        )

    early, middle, late = (noon_plus(days=day) for day in range(3))
    duplicate_row = (1, "Oak", None, middle, "general")
    assert append_and_run() == []
    append_and_run(
        duplicate_row,
        duplicate_row,
        (3, "Oak", None, late, None),
        (4, "Oak", "", late, ""),
        (5, None, None, None),
    )
    assert append_and_run(
        duplicate_row,
        (2, "Oak", None, late, "mobile"),
        (6, "Oak", None, early, "feline"),
        (7, "Oak", "", None, "feline"),
        (4, "A known id under a new name", "", late, ""),
    ) == [
        (3, "Oak", None, None, early, late, 4),
        (4, "Oak", "", "", late, late, 2),
        (5, None, None, None, None, None, 1),
    ]


# The state table in which each stream retains data from earlier micro-batches.
HISTORIES = {
    "stream_work_status": "attempts",
    "stream_enriched_facilities": "pages",
    "stream_collector_sessions": "slots",
}
DAYS, KEYS_PER_DAY = 30, 20


def write_daily_batch(input_dir: Path, day: int) -> str:
    """Write one day's input: new keys, a late row for a key from two days earlier, and a hot key updated daily."""
    keys = [
        *range(day * KEYS_PER_DAY, (day + 1) * KEYS_PER_DAY),
        max(day - 2, 0) * KEYS_PER_DAY,
    ]
    id_key_pairs = [(1000 * day + n, key) for n, key in enumerate([*keys, 1])]

    def make_log_line(key: int) -> str:
        return f"{noon_plus(days=key // KEYS_PER_DAY, minutes=29 * (key % KEYS_PER_DAY)):%Y-%m-%d %H:%M:%S},000 - INFO - x"

    # The file source processes files in modification time order, so each batch needs a distinct timestamp.
    time.sleep(0.02)
    return append_input_files(
        input_dir,
        search_attempts=[
            {"attempt_id": row_id, "run_id": key, "attempt": 99 - day}
            for row_id, key in id_key_pairs
        ],
        search_pages=[
            {"page_id": key, "html": make_results_page('[{"name":"Oak"}]')}
            for key in keys
        ],
        detail_pages=[
            {"page_id": row_id, "search_page_id": key, "attempt": 99 - day}
            for row_id, key in id_key_pairs
        ],
        log_lines=[
            {"run_id": 1, "line_no": row_id, "line": make_log_line(key)}
            for row_id, key in id_key_pairs[:-1]
        ],
    )


@pytest.fixture(scope="module")
def history_reads(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("days")
    scanned_row_counts = defaultdict(list)
    original_scan = VersionedTable._scan
    data_dir = [write_daily_batch(root / "in", day) for day in range(DAYS)][-1]

    def counting_scan(table: VersionedTable, folders: list[str]):
        paths = [path for folder in folders for path in Path(folder).rglob("*.parquet")]
        scanned_row_counts[Path(table.path).name].append(
            [pq.read_metadata(path).num_rows for path in paths]
        )
        return original_scan(table, folders)

    def check_stream(name: str) -> list[list[int]]:
        options = {"output_dir": str(root / name), "files_per_batch": 1}
        if name in SQL_STATEMENT_PATHS:
            assert_matches_reference_sql(spark, name, data_dir, **options)
        else:
            assert_matches_reference(spark, name, ReferenceJobs(data_dir), **options)
        return scanned_row_counts[HISTORIES[name]]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "_scan", counting_scan)
        return run_checks_in_parallel(request, check_stream)


def test_key_history_handles_non_monotonic_clock(spark, tmp_path):
    ddl = "key int, value int, _times array<bigint>, _now bigint"
    history = KeyHistory(
        make_df(spark, ddl, []).select("key", "value"),
        str(tmp_path),
        ["key"],
        lambda df: df.distinct(),
    )
    batch_times = [500, 300, 600]
    for batch_no, now in enumerate(batch_times, 1):
        history_df = history.update(
            make_df(
                spark,
                ddl,
                [(1, batch_no, None, None), (1, None, batch_times[:batch_no], now)],
            )
        )
    assert collect_sorted_tuples(history_df, "value") == [(1,), (2,), (3,)]
