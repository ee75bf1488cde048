"""Tests for per-city CSV files: overhead at high file counts and consistency across storage backends."""

import uuid
from collections.abc import Iterable

import pytest

from clinicatlas.operators.flat import HEADERS
from clinicatlas.sources import city_files
from clinicatlas.sources.city_files import CityFiles
from tests.helpers import make_arrow_table, make_df, collect_sorted_tuples

HEADER = tuple(HEADERS.values())


def write_test_city_files(
    spark, root: str, export_names: dict[int, str], rows: Iterable[tuple]
) -> CityFiles:
    """Write one file per page in ``export_names``. Rows are ``(page_id, pos, text)``, with ``text`` in every cell."""
    pages_df = make_df(
        spark,
        "search_page_id bigint, start_no int, run_id bigint, country string, export_name string",
        [(page_id, 1, 7, "Land", name) for page_id, name in export_names.items()],
    )
    flat_df = make_df(
        spark,
        "search_page_id bigint, pos int, "
        + ", ".join(f"{name} string" for name in HEADERS),
        [(page_id, pos, *[text] * len(HEADERS)) for page_id, pos, text in rows],
    )
    store = CityFiles(spark, root)
    store.update(pages_df, flat_df)
    return store


def test_avoids_one_task_or_directory_per_file(spark, tmp_path):
    export_names = {page_id: f"town {page_id}_ST" for page_id in range(3000)}
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        store = write_test_city_files(
            spark,
            str(tmp_path),
            export_names,
            [(page_id, 1, name) for page_id, name in export_names.items()],
        )
        actual = collect_sorted_tuples(
            store.read(), "search_page_id", "row_no", "export_name", "cells"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert actual == [
        (page_id, row_no, name, cells)
        for page_id, name in export_names.items()
        for row_no, cells in enumerate([HEADER, (name,) * len(HEADER)])
    ]

    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_count = sum(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )
    assert 0 < task_count < len(export_names) / 3
    assert len(list(tmp_path.rglob("*.csv"))) == len(export_names)
    assert len(list(tmp_path.rglob("*"))) < 1.2 * len(export_names)


def test_mounted_and_remote_stores_write_identical_bytes_and_read_each_others_files(
    spark, tmp_path
):
    mount_table = f"m{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./out", tmp_path.as_uri()
    )
    roots = {"mounted é": f"file://{tmp_path}", "remote": f"viewfs://{mount_table}/out"}
    # Synthetic cell values that cover CSV edge cases.
    texts = [
        None,
        "",
        " ",
        " é 🐕\t",
        '"',
        'a "b", c\\',
        "a\rb",
        "a\r\nb\n",
        "\n",
        "#a",
        "\ufeffa\u2028",
        "x" * 600_000,
    ]
    export_names = {-1: "_ST", 2: "a/b_ST", 3: "a/b_ST", 4: "long" * 100}
    texts_by_page = {
        -1: texts,
        2: [str(pos) for pos in range(12_000)],
        3: ["other"],
        4: [],
    }
    rows = [
        (page_id, pos, text)
        for page_id, page_texts in texts_by_page.items()
        for pos, text in enumerate(page_texts, 1)
    ]
    expected = sorted(
        [(page_id, 0, HEADER) for page_id in export_names]
        + [(page_id, pos, (text or "",) * len(HEADER)) for page_id, pos, text in rows]
    )

    contents = []
    for subdir, root in roots.items():
        paths = collect_sorted_tuples(
            write_test_city_files(
                spark, f"{root}/{subdir}", export_names, reversed(rows)
            ).index(),
            "search_page_id",
            "file_path",
        )
        contents.append(
            [
                (page_id, (tmp_path / subdir / path).read_bytes())
                for page_id, path in paths
            ]
        )
        for read_root in roots.values():
            actual_df = CityFiles(spark, f"{read_root}/{subdir}").read()
            assert (
                collect_sorted_tuples(actual_df, "search_page_id", "row_no", "cells")
                == expected
            )
    assert contents[0] == contents[1]


def test_failed_or_retried_task_leaves_no_partial_csv_files(tmp_path):
    def generate_batches(should_fail: bool):
        for page_id, line in [(1, "a"), (2, "b"), (2, "c")]:
            if should_fail and line == "c":
                raise OSError("stopped for the test")
            row = {
                "search_page_id": page_id,
                "file_path": f"out/{page_id}.csv",
                "line": line,
            }
            yield from make_arrow_table(
                "search_page_id bigint, file_path string, line string", [row]
            ).to_batches()

    def read_csv_files() -> dict[str, str]:
        return {path.name: path.read_text() for path in tmp_path.rglob("*.csv")}

    complete_files = {"1.csv": "a\n", "2.csv": "b\nc\n"}
    for expected_after_failure in ({"1.csv": "a\n"}, complete_files):
        with pytest.raises(OSError, match="stopped for the test"):
            list(
                city_files._write_files(
                    str(tmp_path), generate_batches(should_fail=True)
                )
            )
        assert read_csv_files() == expected_after_failure
        (written,) = city_files._write_files(
            str(tmp_path), generate_batches(should_fail=False)
        )
        assert (
            written["search_page_id"].to_pylist() == [1, 2]
            and read_csv_files() == complete_files
        )
