"""Tests for the generic join, sequence and graph operators against brute-force references."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from clinicatlas.operators.components import connected_components
from clinicatlas.operators.joins import KeySet, join_lookup, tiled_join
from clinicatlas.operators.sequences import top_n_per_key, with_preceding_aggregates
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    make_df,
    override_spark_conf,
    collect_sorted_tuples,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_lookup_matches_null_keys(spark):
    df = make_df(spark, "key string, n int", [("a", 1), (None, 2), ("", 3)])
    lookup_df = make_df(spark, "key string, fact string", [("a", "A"), (None, "none")])
    assert collect_sorted_tuples(join_lookup(df, lookup_df, ["key"]), "n", "fact") == [
        (1, "A"),
        (2, "none"),
        (3, None),
    ]


def test_lookup_against_aggregate_uses_skew_join(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 10 < 9, 0, id) AS key", "md5(string(id)) AS payload"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with override_spark_conf(spark, NO_BROADCAST | skew_join_conf):
        assert "skew=true" in get_final_plan(
            join_lookup(df, df.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (100, False)])
def test_key_set_is_broadcast_only_below_its_limit(spark, limit, broadcast):
    keys = KeySet(spark.range(20).selectExpr("id % 10 AS id"), broadcast_bytes=limit)
    with override_spark_conf(spark, NO_BROADCAST):
        matched_df = keys.pick_and_read(
            spark.range(100), "id", lambda df: df.withColumn("twice", F.col("id") * 2)
        )
        assert ("BroadcastHashJoin" in get_final_plan(matched_df)) == broadcast
    assert collect_sorted_tuples(matched_df) == [(n, 2 * n) for n in range(10)]


def test_large_key_set_skips_files_without_matching_keys(spark, tmp_path):
    spark.range(100, numPartitions=10).write.parquet(str(tmp_path / "a table"))
    pages_df = spark.read.parquet(str(tmp_path / "a table"))
    row_counts = []
    keys = KeySet(make_df(spark, "id bigint", [(0,), (99,)]), broadcast_bytes=0)
    assert collect_sorted_tuples(
        keys.pick_and_read(
            pages_df, "id", lambda df: row_counts.append(df.count()) or df
        )
    ) == [(0,), (99,)]
    assert row_counts == [20]


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df = spark.range(400).selectExpr("if(id < 300, 0, id % 7) AS key", "id AS a")
    right_df = spark.range(300).selectExpr("if(id < 200, 0, id % 9) AS key", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=40)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    partition_sizes = Counter(
        collect_sorted_tuples(joined_df.select(F.spark_partition_id().alias("task")))
    )
    assert max(partition_sizes.values()) < 0.5 * partition_sizes.total()


def test_tiled_join_with_strip_distributes_hot_key_and_colocates_matches_per_left_row(
    spark,
):
    left_df = spark.range(400).selectExpr(
        "if(id < 300, 0, nullif(id % 11, 1)) AS key", "id AS a"
    )
    right_df = spark.range(300).selectExpr(
        "if(id < 200, 0, nullif(id % 9, 1)) AS key", "id AS b"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=40, strip="strip")
    assert collect_sorted_tuples(joined_df.drop("strip")) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assignments = collect_sorted_tuples(
        joined_df.select("a", F.spark_partition_id().alias("task"))
    )
    assert len(set(assignments)) == len({a for a, _ in assignments})
    assert max(
        Counter(partition_id for _, partition_id in assignments).values()
    ) < 0.5 * len(assignments)


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(1000).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [F.desc("id")],
        2,
        "n",
    )
    assert collect_sorted_tuples(top_df) == [
        (0, 996, 2),
        (0, 998, 1),
        (1, 997, 2),
        (1, 999, 1),
    ]
    assert "2, Partial" in get_final_plan(top_df)


@pytest.mark.parametrize("hot", [False, True])
def test_preceding_aggregates_with_and_without_hot_key_splitting(spark, hot):
    rng = Random(5)
    rows = [
        (rng.choice(["a", "a", "b", None]), n, rng.choice([None] * 9 + [n]))
        for n in range(-150, 150)
    ]
    result_df = with_preceding_aggregates(
        make_df(spark, "key string, n int, mark int", rows),
        ["key"],
        ["n"],
        counts={"marks": F.isnotnull("mark")},
        latest={"last_mark": F.col("mark")},
        hot=hot,
    )
    expected = []
    for row in rows:
        preceding_marks = [
            mark
            for key, n, mark in rows
            if key == row[0] and n < row[1] and mark is not None
        ]
        expected.append(
            (*row, len(preceding_marks), max(preceding_marks, default=None))
        )
    assert_same_rows(collect_sorted_tuples(result_df), expected)


def test_connected_components_of_path_and_star_graphs_with_small_batches(spark):
    rng = Random(8)
    groups = [
        list(range(1000)),
        rng.sample(range(2000, 3000), 1000),
        [5500, *range(5000, 5500)],
        [-2, -1],
    ]
    edges = [
        *pairwise(groups[0]),
        *pairwise(groups[1]),
        *((5500, node) for node in groups[2]),
        (-1, -2),
        (9000, 9000),
    ]
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        components_df = connected_components(
            make_df(spark, "a bigint, b bigint", edges), edges_in_memory=200
        )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, min(group)) for group in groups for node in group
    )


def test_connected_components_of_empty_graph(spark):
    assert connected_components(make_df(spark, "a bigint, b bigint", [])).isEmpty()
