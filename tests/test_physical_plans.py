"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from functools import partial

import pytest

from clinicatlas import plans
from clinicatlas.operators import attempts, details, facilities
from clinicatlas.operators.joins import KeySet
from clinicatlas.sources import stores
from clinicatlas.sources.stored import VersionedTable
from clinicatlas.sources.tables import read_table, stream_table
from tests.helpers import (
    JOBS,
    assert_matches_reference_sql,
    get_final_plan,
    override_spark_conf,
    collect_sorted_tuples,
)

# Simulate a large table by forcing many input splits and disabling automatic broadcast joins.
MANY_PARTITIONS = {
    "spark.sql.files.minPartitionNum": "64",
    "spark.sql.files.openCostInBytes": "0",
}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffled_columns(df, capsys) -> set[str]:
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    return {
        column
        for columns in exchange_inputs
        for column in re.findall(r"(\w+)#", columns)
    }


@pytest.mark.parametrize(
    "name", ["detail_sections", "refresh_resolution", "link_substring_matches"]
)
def test_html_is_never_shuffled(spark, tiny_dir, capsys, name):
    with override_spark_conf(spark, MANY_PARTITIONS):
        columns = get_shuffled_columns(JOBS[name](spark, tiny_dir), capsys)
    assert "page_id" in columns and "html" not in columns


def test_attempts_are_deduplicated_in_one_shuffle_after_partial_limit(spark, tiny_dir):
    pages_df = read_table(spark, tiny_dir, "detail_pages")
    with override_spark_conf(spark, MANY_PARTITIONS):
        actual_df = attempts.get_effective_detail_attempts(
            details.parse_details(pages_df.union(pages_df))
        )
        assert re.findall("Exchange|4, Partial", get_final_plan(actual_df)) == [
            "Exchange",
            "4, Partial",
        ]
    expected_df = attempts.get_effective_detail_attempts(details.read_details(pages_df))
    assert collect_sorted_tuples(
        actual_df, "page_id", "try_no"
    ) == collect_sorted_tuples(expected_df, "page_id", "try_no")


@pytest.mark.parametrize(
    ("name", "parses"),
    [("detail_visit_resolution", 1), ("detail_contacts", 1)],
)
def test_each_page_is_parsed_at_most_once(spark, tiny_dir, name, parses):
    assert (
        get_final_plan(JOBS[name](spark, tiny_dir)).count("ArrowEvalPython") == parses
    )


def test_filters_are_pushed_down_and_unused_fields_are_pruned(spark, tiny_dir, capsys):
    plans.search_outcomes(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(kind,search)" in plan
        and "loaded_at" not in plan
        and "from_json" not in plan
    )
    assert not {"mission", "hospital_hours", "phone"} & get_shuffled_columns(
        plans.website_chains(spark, tiny_dir), capsys
    )


@pytest.mark.parametrize(
    "name",
    [
        "radius_search",
        "nearest_facilities",
        "coverage_by_state",
        "duplicate_facility_pairs",
        "listing_changes",
    ],
)
def test_jobs_use_equi_joins_and_avoid_single_partition_exchanges(
    spark, tiny_dir, name
):
    with override_spark_conf(spark, NO_BROADCAST):
        plan = get_final_plan(JOBS[name](spark, tiny_dir))
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|BroadcastExchange", plan
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_captured_html_is_shuffled_at_most_once(
    spark, tiny_dir, monkeypatch, capsys, broadcast_bytes
):
    original_write = VersionedTable.write
    monkeypatch.setattr(
        VersionedTable,
        "write",
        lambda table, df: df.explain("formatted") or original_write(table, df),
    )
    monkeypatch.setattr(
        stores, "KeySet", partial(KeySet, broadcast_bytes=broadcast_bytes)
    )
    with override_spark_conf(spark, NO_BROADCAST):
        assert_matches_reference_sql(spark, "capture_ingest", tiny_dir)
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    assert (
        sum("html#" in columns or "first#" in columns for columns in exchange_inputs)
        == 1
    )


def test_radius_search_ranks_pairs_without_extra_shuffle(spark, tiny_dir, capsys):
    with override_spark_conf(spark, NO_BROADCAST):
        columns = get_shuffled_columns(plans.radius_search(spark, tiny_dir), capsys)
    assert "cell" in columns and "miles" not in columns


def test_nearest_facility_candidates_are_ranked_before_shuffle(spark, tiny_dir):
    with override_spark_conf(spark, NO_BROADCAST):
        plan = get_final_plan(plans.nearest_facilities(spark, tiny_dir))
    assert (
        set(re.findall(r"hashpartitioning\((\w+)#", plan)) == {"parent", "centre_id"}
        and "3, Partial" in plan
    )


def test_deduplication_does_not_shuffle_contact_fields(spark, tiny_dir, capsys):
    contacts_df = facilities.get_current_contacts(
        stream_table(spark, tiny_dir, "facility_records")
    )
    contacts_df.explain("formatted")
    id_exchange_pattern = (
        r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(record_id"
    )
    (columns,) = re.findall(id_exchange_pattern, capsys.readouterr().out)
    assert re.findall(r"(\w+)#", columns) == ["record_id", "name", "address"]
