"""Tests for the side outputs that jobs persist and for reruns against the same output directory."""

import pytest

from clinicatlas import plans
from clinicatlas.sources.stored import SnapshotTable
from clinicatlas.sources.stores import (
    FacilityDirectory,
    FlatExport,
    LocationArchive,
    PageStore,
)
from tests.helpers import (
    assert_same_rows,
    noon_plus,
    append_input_files,
    get_file_mtimes,
    load,
    make_results_page,
    collect_dicts,
    run_reference_sql,
    fail_before_write,
    table,
    collect_sorted_tuples,
)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: collect_sorted_tuples(
        SnapshotTable(spark, str(tmp_path / name)).read(), *columns
    )


def test_captures_are_written_once_to_store_or_quarantine(spark, tmp_path):
    pages = [{"page_id": 1, "html": "é", "loaded_at": noon_plus(days=2)}] * 2 + [
        {"page_id": 2, "html": "x", "city": "\xa0"}
    ]
    data_dir = append_input_files(
        tmp_path / "in", search_pages=pages, detail_pages=[{"page_id": 1, "html": ""}]
    )
    plans.capture_ingest(spark, data_dir, str(tmp_path))
    append_input_files(tmp_path / "in", detail_pages=[{"page_id": 2, "html": "new"}])
    plans.capture_ingest(spark, data_dir, str(tmp_path))
    store = PageStore(spark, str(tmp_path / "pages"))
    assert collect_sorted_tuples(store.read("store"), "html", "capture_day") == [
        ("new", noon_plus().date()),
        ("é", noon_plus().date()),
    ]
    assert collect_sorted_tuples(store.read("quarantine"), "html", "verdict") == [
        ("", "no_html"),
        ("x", "no_place"),
    ]


def test_late_duplicates_are_counted_but_not_stored(spark, tmp_path):
    for copies in (1, 2, 3):
        data_dir = append_input_files(
            tmp_path / "in", search_pages=[{"html": "x"}], detail_pages=[]
        )
        assert collect_sorted_tuples(
            plans.capture_ingest(spark, data_dir, str(tmp_path)), "page_id", "copies"
        ) == [(1, copies)]
    mtimes_before = get_file_mtimes(tmp_path)
    plans.capture_ingest(spark, data_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_archive_files_are_merged_regardless_of_arrival_time(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path / "in",
        work_list=[{}],
        search_pages=[{"html": make_results_page("[{}]")}],
        detail_pages=[],
        archive_files=[
            {
                "file_path": "a",
                "content": '{"old_ST": [1]}',
                "file_day": noon_plus(days=-1).date(),
            }
        ],
    )
    plans.directory_run(spark, data_dir, str(tmp_path))
    initial_df = plans.daily_archive_upsert(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(initial_df, "place_key") == [("old_ST",), ("town_ST",)]

    append_input_files(
        tmp_path / "in",
        archive_files=[{"file_path": "b", "content": '{"town_ST": [], "late_ST": []}'}],
    )
    merged_rows = collect_sorted_tuples(
        plans.daily_archive_upsert(spark, data_dir, str(tmp_path))
    )
    assert len(merged_rows) == 3 and merged_rows == collect_sorted_tuples(
        plans.daily_archive_upsert(spark, data_dir)
    )
    assert len(list(tmp_path.glob(f"archive/*/day={noon_plus(days=-1).date()}"))) == 1


def test_archive_upsert_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path
):
    archive_files = [
        {"content": '{"town_ST": [1], "other_ST": [1]}'},
        {"content": '{"old_ST": [1]}', "file_day": noon_plus(days=-1).date()},
    ]
    first_input_dir = append_input_files(
        tmp_path / "first",
        archive_files=archive_files,
        search_pages=[{"page_id": 5, "html": make_results_page("[{}]")}],
    )
    plans.daily_archive_upsert(spark, first_input_dir, str(tmp_path))
    archive = LocationArchive(spark, str(tmp_path / "archive"))
    rows_before = collect_sorted_tuples(archive.read())

    late_pages = [
        {"captured_at": noon_plus(hours=-1), "html": make_results_page("[]")},
        {"city": "new", "html": make_results_page("[]")},
    ]
    second_input_dir = append_input_files(
        tmp_path / "second", archive_files=archive_files, search_pages=late_pages
    )
    with fail_before_write("archive"):
        plans.daily_archive_upsert(spark, second_input_dir, str(tmp_path))
    assert collect_sorted_tuples(archive.read()) == rows_before

    result_df = plans.daily_archive_upsert(spark, second_input_dir, str(tmp_path))
    assert collect_sorted_tuples(result_df, "place_key", "page_id") == [
        ("new_ST", 2),
        ("old_ST", None),
        ("other_ST", None),
        ("town_ST", 5),
    ]
    assert len(list(tmp_path.glob(f"archive/*/day={noon_plus(days=-1).date()}"))) == 1


def test_reexporting_a_run_replaces_only_that_run(spark, tmp_path):
    export = FlatExport(spark, str(tmp_path))
    export.write(
        table(
            spark,
            "facility_records",
            [{"name": "gone", "city": "elsewhere"}, {"run_id": 2, "name": "kept"}],
        )
    )
    mtimes_before = get_file_mtimes(tmp_path)
    export.write(
        table(
            spark,
            "facility_records",
            [{"name": 'b, "2"\n', "pos": 2}, {"name": "z"}, {"city": "TOWN"}],
        )
    )

    assert collect_sorted_tuples(export.read(), "run_id", "name") == [
        (1, "Oak"),
        (1, 'b, "2"\n'),
        (1, "z"),
        (2, "kept"),
    ]
    assert [
        row["name"] for row in collect_dicts(export.read_city(1, "Land", "ST", "town"))
    ] == ["z", 'b, "2"\n']
    assert (
        len(
            {
                path.rpartition("/")[0]
                for path in export.read_city(1, "Land", "ST", "town").inputFiles()
            }
        )
        == 1
    )
    assert export.read_city(3, "Land", "ST", "town").isEmpty()
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert (
        next(tmp_path.rglob("*.csv"))
        .read_text(encoding="utf-8")
        .startswith(
            "State,City,Name,Address,Phone,Latitude,Longitude,Distance,Practice,Website,Email,"
            "Social Media,Veterinarians,Species Treated,Hospital Hours,Mission,"
        )
    )


def test_facility_directory_is_idempotent_across_overlapping_failed_and_replayed_loads(
    spark, odd_dir, tmp_path
):
    records = load(odd_dir, "facility_records")
    first_batch_df, second_batch_df = (
        table(spark, "facility_records", rows)
        for rows in (records[:700], records[500:])
    )
    FacilityDirectory(spark, str(tmp_path)).load(first_batch_df)
    with fail_before_write("facilities"):
        FacilityDirectory(spark, str(tmp_path)).load(second_batch_df)
    for records in (second_batch_df, first_batch_df):
        FacilityDirectory(spark, str(tmp_path)).load(records)
    directory_df = FacilityDirectory(spark, str(tmp_path)).read()
    assert_same_rows(
        collect_dicts(directory_df),
        run_reference_sql("facility_master", odd_dir).to_pylist(),
    )


def test_invalid_input_is_quarantined(spark, tmp_path, stored):
    # The malformed values in these rows are synthetic.
    data_dir = append_input_files(
        tmp_path / "in",
        archive_files=[
            {"file_path": "cut.json", "content": '{"a": ['},
            {"content": "{}"},
        ],
        export_rows=[
            {"social_media": "see website", "name": "N/A"},
            {"social_media": "{}"},
        ],
        facility_records=[
            {"latitude": "1,5", "longitude": "2"},
            {"latitude": "1.5", "longitude": "2"},
        ],
        log_lines=[
            {"line_no": 1, "line": "end of a line"},
            {"line_no": 2, "line": "2026-03-02 01:09:22,907 - INFO - x"},
        ],
    )
    for job in (
        plans.archive_entries,
        plans.export_read_back,
        plans.facility_points,
        plans.log_events,
    ):
        job(spark, data_dir, str(tmp_path))
    assert stored("unreadable_files", "file_path") == [("cut.json",)]
    assert stored("damaged_rows", "name", "social_media") == [("N/A", "see website")]
    assert stored("unmapped_records", "latitude", "verdict") == [
        ("1,5", "not_a_number")
    ]
    assert stored("points", "lat", "lng") == [(1.5, 2.0)]
    assert stored("stray_lines", "line_no", "line") == [(1, "end of a line")]


def test_doubtful_not_found_and_cover_plan_write_pending_work_lists(
    spark, tmp_path, stored
):
    data_dir = append_input_files(
        tmp_path / "in",
        work_list=[{"data": "not found"}, {"data": "not found", "city": "remote"}],
        place_centres=[
            {"latitude": 10.0, "longitude": 10.0},
            {"latitude": 50.0, "longitude": 10.0, "city": "remote"},
        ],
        facility_records=[{"latitude": "10.1", "longitude": "10"}],
    )
    plans.doubtful_not_found(spark, data_dir, str(tmp_path))
    plans.search_cover_plan(spark, data_dir, str(tmp_path))
    assert stored("retry_work_list") == [(1, "input.xlsx", "Land", 1, "town", "ST", "")]
    assert stored("cover_work_list", "source_file", "row_no", "city", "data") == [
        ("cover_input.xlsx", 1, "town", "")
    ]
