"""End-to-end tests for the directory run: outputs, reruns and recovery from a failure at any step."""

import csv

import pytest

from clinicatlas import plans
from clinicatlas.plans.run import FIRST_START_CUTOFF, FLAT_COLUMNS, DirectoryRun
from clinicatlas.sources.tables import read_table
from clinicatlas.sources.workbooks import WorkListError
from tests.helpers import (
    assert_same_rows,
    noon_plus,
    append_input_files,
    get_file_mtimes,
    make_results_page,
    fail_before_write,
    collect_sorted_tuples,
)
from tests.plain import ReferenceJobs


def test_run_without_work_list_fails_before_writing(spark, tmp_path):
    data_dir = append_input_files(tmp_path / "in", search_pages=[], detail_pages=[])
    with pytest.raises(WorkListError, match="no work list"):
        plans.directory_run(spark, data_dir, str(tmp_path / "out"))
    append_input_files(tmp_path / "in", work_list=[{"source_file": "backup.xlsx"}])
    with pytest.raises(WorkListError, match="no work list"):
        plans.directory_run(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_restart_after_failure_does_not_lose_or_duplicate_rows(
    spark, tiny_dir, tmp_path
):
    reference = ReferenceJobs(tiny_dir)
    inputs = [
        read_table(spark, tiny_dir, name)
        for name in ("work_list", "search_pages", "detail_pages")
    ]

    def make_run() -> DirectoryRun:
        return DirectoryRun(spark, str(tmp_path))

    make_run().start(*inputs, begun_before=FIRST_START_CUTOFF)
    initial_outputs = collect_sorted_tuples(
        make_run().facilities()
    ), collect_sorted_tuples(make_run().rejects())
    with fail_before_write("progress"):
        make_run().start(*inputs)
    assert (
        collect_sorted_tuples(make_run().facilities()),
        collect_sorted_tuples(make_run().rejects()),
    ) == initial_outputs
    with fail_before_write("live"):
        make_run().start(*inputs)
    make_run().start(*inputs)

    mtimes_before = get_file_mtimes(tmp_path)
    make_run().start(*inputs)
    assert get_file_mtimes(tmp_path) == mtimes_before

    assert 0 < len(initial_outputs[0]) < make_run().facilities().count()
    assert_same_rows(
        collect_sorted_tuples(make_run().facilities(), *FLAT_COLUMNS),
        reference.directory_run(),
    )
    assert set(collect_sorted_tuples(make_run().progress(), "start_no")) == {(1,), (2,)}
    statuses = list(reference.work_list_after_run())
    assert_same_rows(
        collect_sorted_tuples(make_run().work_list.read(), "row_id", "data"),
        [(row[0], row[-2]) for row in statuses],
    )
    assert_same_rows(
        collect_sorted_tuples(make_run().work_list.backup(1), "row_id", "data"),
        [(row[0], row[-3]) for row in statuses],
    )

    processed_units = set(
        collect_sorted_tuples(
            make_run().progress(), "run_id", "country", "state", "city"
        )
    )
    assert_same_rows(
        collect_sorted_tuples(make_run().rejects()),
        [row for row in reference.page_rejects() if row[3:7] in processed_units],
    )
    reference.searches = [page for unit in reference.units for page in unit["pages"]]
    archived = collect_sorted_tuples(
        make_run().archive.read(), "day", "place_key", "page_id"
    )
    assert_same_rows(archived, [row[:3] for row in reference.stream_daily_archive()])


def test_run_reads_updates_and_backs_up_live_work_list(spark, tmp_path):
    output_dir = str(tmp_path)
    results_html = make_results_page('[{"name":"Oak"}]')
    data_dir = append_input_files(
        tmp_path / "in",
        work_list=[{"city": "reported"}, {"city": "open"}],
        place_centres=[{"city": "new"}, {"city": "unsearched"}],
        search_attempts=[{"city": "reported", "outcome": "no"}],
        search_pages=[
            {"city": city, "html": results_html} for city in ("reported", "open", "new")
        ],
        detail_pages=[],
    )
    plans.work_list_extend(spark, data_dir, output_dir)
    plans.work_list_status_merge(spark, data_dir, output_dir)
    work_list = DirectoryRun(spark, output_dir).work_list
    rows_before = collect_sorted_tuples(work_list.read())

    assert collect_sorted_tuples(
        plans.directory_run(spark, data_dir, output_dir), "city"
    ) == [("New",), ("Open",)]
    expected_statuses = {
        "new": "added",
        "open": "added",
        "reported": "not found",
        "unsearched": "",
    }
    assert (
        dict(collect_sorted_tuples(work_list.read(), "city", "data"))
        == expected_statuses
    )
    assert collect_sorted_tuples(work_list.backup(1)) == rows_before


def test_rerun_with_late_arriving_pages_matches_fresh_run(spark, tmp_path):
    results_html = make_results_page('[{"name":"Oak"}]')
    detail_html = (
        '<div id="hospitalLocatorDetailsAboveMap"><div class="card-body"><div>Phone: 1</div></div></div>'
        '<div id="HospitalLocatorDetailsBelowMap"></div>'
    )
    data_dir = append_input_files(
        tmp_path / "in",
        work_list=[
            {"city": city}
            for city in ("undetailed", "refused", "overruled", "complete")
        ],
        search_pages=[
            {"city": "undetailed", "html": results_html},
            {"city": "refused"},
            {"city": "overruled", "html": results_html, "attempt": 2},
            {"city": "complete", "html": results_html},
        ],
        detail_pages=[{"city": "refused", "search_page_id": 5, "html": detail_html}],
    )
    plans.directory_city_files(spark, data_dir, str(tmp_path / "rerun"))
    append_input_files(
        tmp_path / "in",
        search_pages=[
            {"page_id": 5, "city": "refused", "html": results_html, "attempt": 2},
            {"page_id": 6, "city": "overruled", "error": "timeout"},
        ],
        detail_pages=[{"page_id": 2, "city": "undetailed", "html": detail_html}],
    )
    with fail_before_write("live", below=tmp_path):
        plans.directory_run(spark, data_dir, str(tmp_path / "rerun"))

    def run_and_collect_outputs(run_name: str) -> list:
        cells_df = plans.directory_city_files(
            spark, data_dir, str(tmp_path / run_name)
        ).drop("file_path")
        run = DirectoryRun(spark, str(tmp_path / run_name))
        return [
            collect_sorted_tuples(df)
            for df in (
                cells_df,
                run.facilities(),
                run.rejects(),
                run.statuses(),
                run.archive.read(),
            )
        ]

    assert run_and_collect_outputs("rerun") == run_and_collect_outputs("fresh")
    rerun = DirectoryRun(spark, str(tmp_path / "rerun"))
    assert dict(collect_sorted_tuples(rerun.facilities(), "city", "phone")) == {
        "Complete": "N/A",
        "Refused": "1",
        "Undetailed": "1",
    }
    assert collect_sorted_tuples(rerun.progress().filter("start_no = 1"), "city") == [
        ("complete",)
    ]


def test_city_files_are_valid_csv_and_not_rewritten_by_later_runs(spark, tmp_path):
    places = [{"city": "Saint/Éloi", "country": country} for country in ("A", "B")]
    results_html = make_results_page('[{"name":"a \\"b\\",\\r\\nc", "address":" é "}]')
    pages = [{**place, "html": results_html} for place in places]
    data_dir = append_input_files(
        tmp_path / "in", work_list=[*places, {}], search_pages=pages, detail_pages=[]
    )
    paths = {
        path
        for (path,) in collect_sorted_tuples(
            plans.directory_city_files(spark, data_dir, str(tmp_path)), "file_path"
        )
    }
    assert len(paths) == 2
    for path in paths:
        with open(tmp_path / path, encoding="utf-8", newline="") as file:
            header, row = csv.reader(file)
        assert (header[:3], row[:4]) == (
            ["State", "City", "Name"],
            ["ST", "Saint/Éloi", 'a "b",\r\nc', " é "],
        )

    mtimes_before = get_file_mtimes(tmp_path / "city_files")
    later_page = {
        "page_id": 9,
        "run_id": 2,
        "html": make_results_page("[]"),
        "captured_at": noon_plus(days=1),
    }
    rerun_df = plans.directory_city_files(
        spark,
        append_input_files(tmp_path / "in", search_pages=[later_page]),
        str(tmp_path),
    )
    assert collect_sorted_tuples(rerun_df, "search_page_id", "row_no") == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (9, 0),
    ]
    assert (
        mtimes_before.items() <= get_file_mtimes(tmp_path / "city_files").items()
        and len(list(tmp_path.rglob("*.csv"))) == 3
    )
