"""Tests that order-dependent jobs split hot keys across partitions without changing their results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinicatlas.operators.sequences import has_hot_key, number_rows
from tests.helpers import (
    assert_matches_reference_sql,
    run_checks_in_parallel,
    collect_sorted_tuples,
)


def test_hot_key_must_exceed_size_and_skew_thresholds(spark):
    def detect_hot_key(num_rows: int, num_keys: int) -> bool:
        return has_hot_key(
            spark.range(num_rows).selectExpr(f"nullif(id % {num_keys}, 0) AS key"),
            ["key"],
        )

    assert [
        detect_hot_key(30_000, 3),
        detect_hot_key(300, 3),
        detect_hot_key(100_000, 10),
        detect_hot_key(0, 1),
    ] == [True, False, False, False]


def test_number_rows_splits_hot_key_across_partitions_when_first_sort_column_ties(
    spark,
):
    df = spark.range(200_000).selectExpr(
        "'hot' AS key", "0 AS moment", "id", "md5(string(id)) AS payload"
    )
    numbered_df = number_rows(df, ["key"], ["moment", "id"], "number").withColumn(
        "task", F.spark_partition_id()
    )
    actual = collect_sorted_tuples(numbered_df, "id", "number", "task", "payload")
    assert [row_number for _, row_number, *_ in actual] == list(range(1, 200_001))
    assert (
        max(Counter(partition_id for _, _, partition_id, _ in actual).values())
        < 120_000
    )


@pytest.fixture(scope="module")
def split_results(request, spark, odd_dir):
    with pytest.MonkeyPatch.context() as patch:
        for module in ("sequences", "facilities"):
            patch.setattr(
                f"clinicatlas.operators.{module}.has_hot_key", lambda df, keys: True
            )
        return run_checks_in_parallel(
            request, lambda name: assert_matches_reference_sql(spark, name, odd_dir)
        )
