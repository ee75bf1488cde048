"""Tests that approximate jobs stay within their stated bounds: sketches, set cover and region clustering."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from clinicatlas import plans
from clinicatlas.models import regions
from clinicatlas.operators import cover, logs, sketches
from clinicatlas.sources.stored import SnapshotTable
from tests.helpers import (
    noon_plus,
    append_input_files,
    make_df,
    load,
    table,
    collect_sorted_tuples,
)


def test_distinct_facility_counts_update_incrementally_from_stored_sketches(
    spark, tmp_path
):
    def make_records(day: int, facility_ids: range) -> list[dict]:
        return [
            {
                "name": str(n // 2),
                "address": [None, ""][n % 2],
                "saved_at": noon_plus(days=day),
            }
            for n in facility_ids
        ]

    early_dir = append_input_files(
        tmp_path / "early",
        facility_records=make_records(0, range(30_000)) + make_records(1, range(3)),
    )
    late_dir = append_input_files(
        tmp_path / "late",
        facility_records=make_records(1, range(5))
        + make_records(3, range(20_000, 60_000)),
    )
    plans.approx_distinct_facilities(spark, early_dir, str(tmp_path))
    daily_counts = collect_sorted_tuples(
        plans.approx_distinct_facilities(spark, late_dir, str(tmp_path))
    )
    assert np.array([row[2:] for row in daily_counts]) == pytest.approx(
        np.array([(30_000, 30_000), (5, 30_000), (40_000, 60_000)]), rel=0.05
    )


def test_distance_quantile_rank_error_is_within_one_percent(spark):
    rng = Random(6)
    miles_by_state = {
        "A": sorted(round(rng.expovariate(0.2), 3) for _ in range(30_000)),
        "B": [4.0],
    }
    rows = [
        {"state": state, "distance": f" {value:.3f}"}
        for state, values in miles_by_state.items()
        for value in values
    ]
    rows += [
        {"state": state, "distance": text}
        for state in "AC"
        for text in (None, "3.2 mi", "-1")
    ]
    records_df = table(spark, "facility_records", rows)
    actual = collect_sorted_tuples(
        sketches.estimate_distance_quantiles(
            records_df.union(records_df.filter("record_id < 9000"))
        )
    )
    assert [(state, count, max_miles) for _, state, count, *_, max_miles in actual] == [
        ("A", 30_000, miles_by_state["A"][-1]),
        ("B", 1, 4.0),
    ]
    for _, state, count, *estimates, _ in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                estimate
                in miles_by_state[state][
                    max(math.floor((quantile - 0.01) * count) - 1, 0) : math.ceil(
                        (quantile + 0.01) * count
                    )
                ]
            )


def test_finds_frequent_errors_when_cardinality_exceeds_sketch_capacity(spark):
    rng = Random(7)
    messages = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(47_000)]
    messages += (
        [f"timeout after {n} ms" for n in range(1760)]
        + ["à un pour cent", ""] * 500
        + ["under half"] * 240
    )
    lines = [
        {"line_no": n, "line": f"2026-03-02 01:09:22,907 - ERROR - {text}"}
        for n, text in enumerate(messages)
    ]
    lines += [lines[-1]] * 5000 + [
        {"line_no": -n, "line": "2026-03-02 01:09:22,907 - INFO - x - ERROR - y"}
        for n in range(1, 900)
    ]
    estimated_counts = dict(
        collect_sorted_tuples(
            logs.find_frequent_errors(table(spark, "log_lines", lines))
        )
    )
    exact_counts = Counter(re.sub("[0-9]+", "#", text) for text in messages)
    assert estimated_counts == pytest.approx(
        {
            text: exact_counts[text]
            for text in ("timeout after # ms", "à un pour cent", "")
        },
        abs=250,
    )


def test_estimates_on_full_tables_are_within_error_bounds(spark, data_dir):
    log_lines = {
        (row["run_id"], row["line_no"]): row["line"] or ""
        for row in load(data_dir, "log_lines")
    }.values()
    error_prefix = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - ERROR - ")
    exact_counts = Counter(
        re.sub("[0-9]+", "#", line[match.end() :])
        for line in log_lines
        if (match := error_prefix.match(line))
    )
    estimated_counts = dict(
        collect_sorted_tuples(plans.approx_frequent_errors(spark, data_dir))
    )
    assert estimated_counts.keys() >= {
        pattern
        for pattern, count in exact_counts.items()
        if count >= 0.01 * exact_counts.total()
    }
    for pattern, occurrences in estimated_counts.items():
        assert (
            abs(occurrences - exact_counts[pattern])
            <= 0.005 * exact_counts.total()
            <= exact_counts[pattern]
        )

    daily_facilities = defaultdict(set)
    for row in load(data_dir, "facility_records"):
        daily_facilities[row["country"], row["saved_at"].date()].add(
            (row["name"], row["address"])
        )
    daily_counts = collect_sorted_tuples(
        plans.approx_distinct_facilities(spark, data_dir)
    )
    cumulative_facilities = defaultdict(set)
    assert [row[:2] for row in daily_counts] == sorted(daily_facilities)
    for country, day, *estimates in daily_counts:
        cumulative_facilities[country] |= daily_facilities[country, day]
        assert estimates == pytest.approx(
            [len(daily_facilities[country, day]), len(cumulative_facilities[country])],
            rel=0.05,
            abs=2,
        )


def greedy_cover_size(coverage: dict) -> int:
    uncovered, selected_count = set().union(*coverage.values()), 0
    while uncovered:
        uncovered -= coverage[
            min(coverage, key=lambda place: (-len(coverage[place] & uncovered), place))
        ]
        selected_count += 1
    return selected_count


def test_cover_plan_is_complete_minimal_and_identical_in_memory_and_with_joins(spark):
    rng = Random(9)
    coverage = {
        f"town {n}": {3 * n + rng.randint(-9, 9) for _ in range(rng.randint(1, 12))}
        for n in range(80)
    }
    coverage |= {"island": {1000}, "twin a": {2000, 2001}, "twin b": {2000, 2001}}
    coverage |= {
        "needless": {3001, 3002, 3003, 3004},
        "west": {3000, 3001, 3002},
        "east": {3003, 3004, 3005},
    }
    rows = [
        {"city": city, "name": str(facility)}
        for city, facilities in coverage.items()
        for facility in facilities
    ]
    records_df = table(spark, "facility_records", rows * 2)
    in_memory_plan, join_based_plan = (
        collect_sorted_tuples(
            cover.select_covering_places(records_df, limit),
            "city",
            "facilities",
            "only_here",
        )
        for limit in (10_000, 4)
    )
    assert in_memory_plan == join_based_plan

    coverage_counts = Counter(
        facility for city, *_ in in_memory_plan for facility in coverage[city]
    )
    assert coverage_counts.keys() == set().union(*coverage.values())
    assert len(in_memory_plan) < greedy_cover_size(coverage)
    for city, facility_count, exclusive_count in in_memory_plan:
        assert facility_count == len(coverage[city])
        assert (
            1
            <= exclusive_count
            == sum(coverage_counts[facility] == 1 for facility in coverage[city])
        )


@pytest.mark.parametrize("cluster_links", [5000, 20_000])
def test_cover_plan_matches_greedy_on_long_tie_chain_at_any_task_size(
    spark, cluster_links
):
    rows = [
        {"city": f"{n:05}", "name": str(facility)}
        for n in range(8000)
        for facility in (n, n + 1)
    ]
    plan = collect_sorted_tuples(
        cover.select_covering_places(
            table(spark, "facility_records", rows), cluster_links
        ),
        "city",
    )
    assert [int(city) for (city,) in plan] == [*range(0, 8000, 2), 7999]


def test_cover_plan_is_complete_and_minimal_on_sample_data(spark, sample_dir):
    coverage = defaultdict(set)
    for row in load(sample_dir, "facility_records"):
        coverage[row["country"], row["state"], row["city"]].add(
            (row["name"], row["address"])
        )
    plan = collect_sorted_tuples(plans.search_cover_plan(spark, sample_dir))
    coverage_counts = Counter(
        facility for row in plan for facility in coverage[row[:3]]
    )
    assert coverage_counts.keys() == set().union(*coverage.values()) and len(
        plan
    ) <= greedy_cover_size(coverage)
    for *place, facility_count, exclusive_count in plan:
        assert facility_count == len(coverage[tuple(place)])
        assert (
            1
            <= exclusive_count
            == sum(
                coverage_counts[facility] == 1 for facility in coverage[tuple(place)]
            )
        )


def vectors(points) -> np.ndarray:
    lat, lng = np.radians(np.array(points, float)).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )


def assert_compact_regions(result_df, coordinates_by_id: dict) -> None:
    rows = collect_sorted_tuples(result_df)
    points = vectors([coordinates_by_id[row[0]] for row in rows])
    assigned_centres = vectors([row[2:] for row in rows])
    points_by_region = defaultdict(list)
    for point, row in zip(points, rows):
        points_by_region[row[1]].append(point)
    assert sorted(points_by_region) == list(
        range(1, min(12, len({coordinates_by_id[row[0]] for row in rows})) + 1)
    )

    def compute_inertia(cluster_points) -> float:
        vector_sum = np.sum(cluster_points, axis=0)
        return np.square(cluster_points - vector_sum / np.linalg.norm(vector_sum)).sum()

    distances = np.linalg.norm(points - assigned_centres, axis=1)
    assert (
        distances
        <= np.linalg.norm(
            points[:, None] - np.unique(assigned_centres, axis=0), axis=2
        ).min(axis=1)
        + 1e-9
    ).all()
    assert (
        sum(map(compute_inertia, points_by_region.values()))
        >= 0.99 * np.square(distances).sum() - 1e-24
    )
    assert np.square(distances).sum() <= 0.2 * compute_inertia(points) + 1e-24


def test_sample_regions_are_compact_and_stored_centres_assign_new_facilities(
    spark, sample_dir, tmp_path
):
    coordinates_by_id = {
        row["record_id"]: (row["latitude"], row["longitude"])
        for row in load(sample_dir, "facility_records")
    }
    assert_compact_regions(
        plans.service_regions(spark, sample_dir, str(tmp_path)), coordinates_by_id
    )
    centres_df = SnapshotTable(spark, str(tmp_path / "region_centres")).read()
    new_facilities_df = make_df(
        spark, "expected int, lat double, lng double", collect_sorted_tuples(centres_df)
    )
    assert collect_sorted_tuples(
        regions.assign_regions(new_facilities_df, centres_df), "expected", "region"
    ) == [(n, n) for n in range(1, 13)]


@pytest.mark.parametrize(
    "points",
    [
        [(5, 5)] * 3,
        [(5, 179.9), (5, -179.9), (-5, -0.1)] * 2,
        [(10 + n % 7 / 1e4, 10 + n % 11 / 1e4) for n in range(77)] + [(-60, -100)],
    ],
    ids=["one point", "three points", "one block and an outlier"],
)
def test_regions_are_compact_for_few_or_tightly_clustered_points(
    spark, tmp_path, points
):
    rows = [
        {"address": str(n), "latitude": str(lat), "longitude": str(lng)}
        for n, (lat, lng) in enumerate(points)
    ]
    result_df = plans.service_regions(
        spark, append_input_files(tmp_path, facility_records=rows)
    )
    assert_compact_regions(result_df, dict(enumerate(points, 1)))
