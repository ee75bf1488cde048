"""Tests for spatial operators against brute-force references, covering dense areas, poles and the antimeridian."""

import string
from itertools import combinations
from random import Random

import numpy as np
import pytest

from clinicatlas.operators import density, duplicates, proximity, similar_names
from clinicatlas.operators.point_tree import PointTree
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    make_df,
    table,
    collect_sorted_tuples,
)
from tests.plain import edit_distance, haversine_miles


def generate_points(count: int, seed: int) -> np.ndarray:
    """Generate points around three sites at scales from metres to continents; every tenth point is identical."""
    rng = np.random.default_rng(seed)
    sites = np.array([(45.0, 180.0), (89.99, 0.0), (-30.0, 20.0)])[
        rng.integers(3, size=count)
    ]
    lat, lng = (
        sites
        + rng.normal(size=(count, 2)) * 10.0 ** rng.integers(-5, 2, size=(count, 1))
    ).T
    points = np.column_stack(
        [np.where(lat > 90, 180 - lat, lat), (lng + 180) % 360 - 180]
    ).round(9)
    points[::10] = points[0]
    return points


FACILITIES = generate_points(2500, seed=1)
CENTRES = generate_points(200, seed=2)


def create_facility_records(spark, points, names=None):
    rows = [
        {
            "record_id": n,
            "name": names[n] if names else "Oak",
            "address": str(n),
            "latitude": f"{lat:.9f}",
            "longitude": f"{lng:.9f}",
        }
        for n, (lat, lng) in enumerate(points)
    ]
    return table(spark, "facility_records", rows)


def create_place_centres(spark, points):
    rows = [
        {"centre_id": n, "city": str(n), "latitude": lat, "longitude": lng}
        for n, (lat, lng) in enumerate(points)
    ]
    return table(spark, "place_centres", rows)


@pytest.mark.parametrize("miles", [0.0, 0.001, 20.0, 13_000.0])
def test_radius_search_matches_brute_force_at_any_radius(spark, miles):
    centres = np.vstack([CENTRES[:20], FACILITIES[:1]])
    result_df = proximity.find_facilities_within(
        create_place_centres(spark, centres),
        create_facility_records(spark, FACILITIES),
        miles,
    )
    expected = []
    for centre_id, distances in enumerate(haversine_miles(centres, FACILITIES)):
        nearby_ids = np.argsort(distances, kind="stable")[: (distances <= miles).sum()]
        expected += [
            (centre_id, record_id, rank)
            for rank, record_id in enumerate(nearby_ids.tolist(), 1)
        ]
    assert_same_rows(
        collect_sorted_tuples(result_df, "centre_id", "record_id", "result_no"),
        expected,
    )


def create_centres_from_rows(spark, rows):
    return table(
        spark,
        "place_centres",
        [dict(zip(("centre_id", "latitude", "longitude"), row)) for row in rows],
    )


def create_edge_case_records(spark):
    """Create four facilities with coordinates (one duplicated, one with a null name) and one without coordinates."""
    rows = [
        (1, "Oak", "10.01"),
        (1, "Oak", "10.01"),
        (2, None, "10.03"),
        (3, "", "50.02"),
        (4, "Elm", "50.04"),
    ]
    records = [
        {"record_id": n, "name": name, "latitude": lat, "longitude": "10"}
        for n, name, lat in rows
    ]
    return table(spark, "facility_records", [*records, {"record_id": 5, "name": "Ash"}])


@pytest.mark.parametrize(
    ("centres", "expected"),
    [
        ([(None, 10, 10), (7, None, 10), (8, 0, 0)], {None: [1, 2]}),
        ([(7, 10, 10), (7, 10, 10)], {7: [1, 1, 2, 2]}),
        ([(7, 10, 10), (7, 50, 10), (8, 50, 10)], {7: [1, 3, 2, 4], 8: [3, 4]}),
        ([(None, 10, 10), (None, 50, 10)], {None: [1, 3, 2, 4]}),
        ([], {}),
    ],
)
def test_radius_search_ranks_duplicate_or_null_centre_ids_as_one_group(
    spark, centres, expected
):
    result_df = proximity.find_facilities_within(
        create_centres_from_rows(spark, centres), create_edge_case_records(spark)
    )
    expected_rows = [
        (centre_id, *neighbour)
        for centre_id, record_ids in expected.items()
        for neighbour in enumerate(record_ids, 1)
    ]
    assert result_df.columns == ["centre_id", "record_id", "name", "miles", "result_no"]
    assert_same_rows(
        collect_sorted_tuples(result_df, "centre_id", "result_no", "record_id"),
        expected_rows,
    )


@pytest.mark.parametrize(("centres", "facilities"), [(400, 500), (30, 5000), (2, 5000)])
def test_radius_search_in_dense_area(spark, centres, facilities):
    points = (
        40 + np.random.default_rng(3).random((centres + facilities, 2)) / 10
    ).round(9)
    result_df = proximity.find_facilities_within(
        create_place_centres(spark, points[:centres]),
        create_facility_records(spark, points[centres:]),
    )
    assert result_df.columns == ["centre_id", "record_id", "name", "miles", "result_no"]
    result_pdf = (
        result_df.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pandas()
    )
    ranked_ids = result_pdf.pivot(
        index="centre_id", columns="result_no", values="record_id"
    )
    assert np.array_equal(
        ranked_ids,
        np.argsort(haversine_miles(points[:centres], points[centres:]), kind="stable"),
    )
    if centres == 400:
        assert result_pdf["task"].value_counts().max() < len(result_pdf) / 3


def test_single_skewed_centre_does_not_shuffle_all_pairs(spark):
    centres_df = create_place_centres(spark, [(40, 40), *[(10, 10)] * 500])
    result_df = proximity.find_facilities_within(
        centres_df, create_facility_records(spark, [(40, 40)] * 5000 + [(10, 10)] * 100)
    )
    assert "hashpartitioning(centre_id" not in get_final_plan(result_df)
    assert collect_sorted_tuples(result_df.groupBy("centre_id").max("result_no")) == [
        (0, 5000),
        *((n, 100) for n in range(1, 501)),
    ]


@pytest.mark.parametrize(("facilities", "count"), [(2500, 3), (2500, 40), (2, 3)])
def test_knn_matches_brute_force_at_any_distance(spark, facilities, count):
    centres = np.vstack([CENTRES, [(-45.0, 0.0), (-90.0, 0.0)]])
    result_df = proximity.find_nearest_facilities(
        create_place_centres(spark, centres),
        create_facility_records(spark, FACILITIES[:facilities]),
        count,
    )
    ranked_ids = np.argsort(
        haversine_miles(centres, FACILITIES[:facilities]), kind="stable"
    )[:, :count].tolist()
    expected = [
        (centre_id, *neighbour)
        for centre_id, record_ids in enumerate(ranked_ids)
        for neighbour in enumerate(record_ids, 1)
    ]
    assert_same_rows(
        collect_sorted_tuples(result_df, "centre_id", "nearness", "record_id"), expected
    )


@pytest.mark.parametrize(
    ("centres", "expected"),
    [
        ([(None, 10, 10), (7, None, 10), (8, 0, 0)], {None: [1, 2, 3]}),
        ([(7, 10, 10), (7, 10, 10)], {7: [1, 2, 3]}),
        ([(7, 10, 10), (7, 50, 10), (8, 50, 10)], {7: [1, 3, 2], 8: [3, 4, 2]}),
        ([], {}),
    ],
)
def test_knn_ranks_duplicate_or_null_centre_ids_as_one_group(spark, centres, expected):
    result_df = proximity.find_nearest_facilities(
        create_centres_from_rows(spark, centres), create_edge_case_records(spark)
    )
    names = {1: "Oak", 2: None, 3: "", 4: "Elm"}
    expected_rows = [
        (centre_id, rank, n, names[n])
        for centre_id, record_ids in expected.items()
        for rank, n in enumerate(record_ids, 1)
    ]
    assert_same_rows(
        collect_sorted_tuples(result_df, "centre_id", "nearness", "record_id", "name"),
        expected_rows,
    )


def test_knn_excludes_facilities_with_null_id(spark):
    rows = [
        {"record_id": n, "name": str(n), "latitude": "10", "longitude": "10"}
        for n in (None, 1)
    ]
    result_df = proximity.find_nearest_facilities(
        create_centres_from_rows(spark, [(7, 11, 11)]),
        table(spark, "facility_records", rows),
    )
    assert collect_sorted_tuples(result_df, "nearness", "record_id") == [(1, 1)]


def test_knn_in_dense_area_does_not_expand_surrounding_cells(spark, monkeypatch):
    points = (40 + np.random.default_rng(6).random((3300, 2)) / 20).round(9)
    expanded_cells = []
    original_opened = PointTree._opened
    monkeypatch.setattr(
        PointTree,
        "_opened",
        lambda *args: expanded_cells.append(original_opened(*args))
        or expanded_cells[-1],
    )
    result_df = proximity.find_nearest_facilities(
        create_place_centres(spark, points[:300]),
        create_facility_records(spark, points[300:]),
    )
    ranked_ids = np.argsort(haversine_miles(points[:300], points[300:]), kind="stable")[
        :, :3
    ].tolist()
    expected = [
        (centre_id, *neighbour)
        for centre_id, record_ids in enumerate(ranked_ids)
        for neighbour in enumerate(record_ids, 1)
    ]
    assert_same_rows(
        collect_sorted_tuples(result_df, "centre_id", "nearness", "record_id"), expected
    )
    assert expanded_cells[0].count() < 4 * 300


def test_suspect_rows_report_facility_count_and_min_distance_within_radius(spark):
    work_list_df = table(
        spark,
        "work_list",
        [{"city": str(n), "data": "not found"} for n in range(len(CENTRES))],
    )
    result_df = proximity.find_suspect_not_found_rows(
        work_list_df,
        create_place_centres(spark, CENTRES),
        create_facility_records(spark, FACILITIES),
        miles=0.7,
    )
    distances = enumerate(haversine_miles(CENTRES, FACILITIES))
    expected = [
        (centre_id, int((row <= 0.7).sum()), float(row.min()))
        for centre_id, row in distances
        if row.min() <= 0.7
    ]
    assert_same_rows(
        collect_sorted_tuples(result_df, "centre_id", "facilities", "nearest_miles"),
        expected,
    )


def test_density_clusters_match_brute_force_dbscan(spark):
    chain = [(0.5, 0.015 * step) for step in range(300)]
    points = np.vstack([FACILITIES, chain]).round(9)
    adjacency = haversine_miles(points, points) <= 3
    is_core = adjacency.sum(axis=1) >= 5
    num_points = len(points)
    labels = np.where(is_core, np.arange(num_points), num_points)
    while not np.array_equal(
        labels,
        propagated := np.where(adjacency[:, is_core], labels[is_core], num_points).min(
            axis=1
        ),
    ):
        labels = np.append(propagated, num_points)[propagated]
    roles = np.where(is_core, "core", np.where(labels < num_points, "border", "noise"))
    cluster_ids = [None if label == num_points else label for label in labels.tolist()]
    expected = zip(
        range(num_points), adjacency.sum(axis=1).tolist(), roles.tolist(), cluster_ids
    )
    assert set(roles) == {"core", "border", "noise"}
    assert_same_rows(
        collect_sorted_tuples(
            density.cluster_by_density(create_facility_records(spark, points))
        ),
        expected,
    )


@pytest.mark.parametrize("crowd", [1, 1000])
def test_finds_similar_names_at_same_location(spark, crowd):
    rng = Random(4)
    names = []
    for length in [*range(1, 18), 25, 40]:
        chars = rng.choices("abcé𝔵1", k=length)
        for _ in range(8):
            names.append("".join(chars))
            position = rng.randint(0, len(chars))
            chars[position : position + rng.randint(0, 1)] = rng.choices(
                "abcé𝔵1", k=rng.randint(0, 1)
            )
    result_df = duplicates.find_similar_neighbours(
        create_facility_records(spark, [(10, 180)] * len(names), names), crowd=crowd
    )
    distances = [
        (a, b, edit_distance(names[a], names[b]))
        for a, b in combinations(range(len(names)), 2)
    ]
    expected = [
        (a, b, edits)
        for a, b, edits in distances
        if names[a] and 5 * edits <= max(len(names[a]), len(names[b]))
    ]
    assert len(expected) > 100
    assert (
        collect_sorted_tuples(result_df, "record_id_a", "record_id_b", "edits")
        == expected
    )


def test_common_suffix_yields_few_candidate_pairs_without_missing_matches(spark):
    rng = Random(5)
    names = [
        "".join(rng.choices(string.ascii_lowercase, k=6 + n % 5)) + "animalhospital"
        for n in range(1500)
    ]
    names_df = make_df(
        spark,
        "id bigint, cell int, text string",
        [(n, 0, name) for n, name in enumerate(names)],
    )
    assert (
        similar_names.find_candidate_name_pairs(
            names_df.drop("id"), names_df.drop("id")
        ).count()
        < 0.05 * len(names) ** 2
    )

    all_pairs_df = (
        names_df.alias("a").join(names_df.alias("b"), "cell").where("a.id < b.id")
    )
    expected_df = all_pairs_df.where(
        "5 * levenshtein(a.text, b.text) <= greatest(length(a.text), length(b.text))"
    )
    result_df = duplicates.find_similar_neighbours(
        create_facility_records(spark, [(10, 10)] * len(names), names)
    )
    assert (
        collect_sorted_tuples(result_df, "record_id_a", "record_id_b")
        == collect_sorted_tuples(expected_df.selectExpr("a.id AS a", "b.id AS b"))
        != []
    )
