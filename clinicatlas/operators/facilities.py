"""Derive each facility's current state, history and changes from the records of overlapping searches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.functions.contacts import (
    normalize_email,
    normalize_phone,
    extract_host,
)
from clinicatlas.operators.joins import join_lookup
from clinicatlas.operators.sequences import (
    has_hot_key,
    latest_per_key,
    with_preceding_aggregates,
)
from clinicatlas.schemas import FACILITY_KEY, PLACE_KEY, UNIT_KEY

# A facility's current record is the last one in this sort order.
RECENCY_ORDER = ("saved_at", "record_id")
CONTACT_FIELDS = ("phone", "website", "email", "practice")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records by ``record_id``."""
    return records.dropDuplicates(["record_id"])


def get_current_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each facility."""
    return latest_per_key(records, FACILITY_KEY, RECENCY_ORDER)


def _first_last_seen_aggs() -> list[Column]:
    return [F.min("saved_at").alias("first_seen"), F.max("saved_at").alias("last_seen")]


def aggregate_sightings(sightings: DataFrame) -> DataFrame:
    """Aggregate deduplicated records into each facility's first and last seen times, record count and place count."""
    per_place = sightings.groupBy(*FACILITY_KEY, *PLACE_KEY).agg(
        *_first_last_seen_aggs(), F.count("*").alias("sightings")
    )
    return per_place.groupBy(*FACILITY_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        F.count("*").alias("places"),
    )


def get_current_contacts(records: DataFrame) -> DataFrame:
    """Return each facility's latest contact fields, first and last seen times and record count. Supports streaming.

    Rows with the same ``record_id`` are exact duplicates and can only affect the count. Deduplication therefore
    shuffles only ids and facility keys, and each task emits a facility's contact fields just once.
    """
    contact_rows = records.select(
        *FACILITY_KEY, F.struct(*RECENCY_ORDER, *CONTACT_FIELDS).alias("record")
    )
    count_rows = deduplicate_records(records.select("record_id", *FACILITY_KEY)).select(
        *FACILITY_KEY, F.lit(True).alias("counted")
    )
    return (
        contact_rows.unionByName(count_rows, allowMissingColumns=True)
        .groupBy(*FACILITY_KEY)
        .agg(
            F.max("record").alias("current"),
            F.min("record.saved_at").alias("first_seen"),
            F.count("counted").alias("sightings"),
        )
        .filter("sightings > 0")
        .selectExpr(
            "current.*",
            *FACILITY_KEY,
            "first_seen",
            "current.saved_at AS last_seen",
            "sightings",
        )
        .select(
            "record_id",
            *FACILITY_KEY,
            *CONTACT_FIELDS,
            "first_seen",
            "last_seen",
            "sightings",
        )
    )


def build_contact_list(records: DataFrame) -> DataFrame:
    """Select each facility's latest valid phone, email and website host independently, dropping facilities with none."""
    normalized_cols = {
        "phone_digits": normalize_phone("phone"),
        "email": normalize_email("email"),
        "host": extract_host("website"),
    }
    recency = F.struct(*RECENCY_ORDER)
    return (
        records.withColumns(normalized_cols)
        .groupBy(*FACILITY_KEY)
        .agg(
            F.max_by("record_id", recency).alias("record_id"),
            *(
                F.max_by(name, F.when(F.isnotnull(name), recency)).alias(name)
                for name in normalized_cols
            ),
        )
        .dropna("all", subset=list(normalized_cols))
        .select("record_id", *FACILITY_KEY, *normalized_cols)
    )


def build_contact_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each facility's contact fields from records with a parsed detail page."""
    is_skewed = has_hot_key(records, FACILITY_KEY)
    sightings = (
        records.filter("website IS NOT NULL")
        .select(
            *FACILITY_KEY, *RECENCY_ORDER, F.struct(*CONTACT_FIELDS).alias("contact")
        )
        .distinct()
    )
    with_previous = with_preceding_aggregates(
        sightings,
        FACILITY_KEY,
        RECENCY_ORDER,
        latest={"before": F.col("contact")},
        hot=is_skewed,
    )
    with_changes = with_previous.selectExpr(
        *FACILITY_KEY, *RECENCY_ORDER, "if(contact <=> before, NULL, contact) AS change"
    )
    with_change_counts = with_preceding_aggregates(
        with_changes,
        FACILITY_KEY,
        RECENCY_ORDER,
        counts={"changes_before": F.isnotnull("change")},
        hot=is_skewed,
    )
    # Each record belongs to one version. A change also emits a row that closes the previous version.
    version_rows = with_change_counts.selectExpr(
        "*",
        """inline(if(change IS NULL,
                     array((changes_before AS version_no, false AS ends)),
                     array((changes_before AS version_no, true AS ends),
                           (changes_before + 1 AS version_no, false AS ends))))""",
    )
    versions = (
        version_rows.filter("version_no > 0")
        .groupBy(*FACILITY_KEY, "version_no")
        .agg(
            F.expr(
                "first((record_id, saved_at, change)) FILTER (WHERE change IS NOT NULL AND NOT ends) AS start"
            ),
            F.expr("max(saved_at) FILTER (WHERE ends) AS valid_to"),
            F.expr("count_if(NOT ends) AS sightings"),
        )
    )
    return versions.selectExpr(
        "start.record_id",
        *FACILITY_KEY,
        "int(version_no)",
        "start.change.*",
        "start.saved_at AS valid_from",
        "valid_to",
        "sightings",
    )


def diff_consecutive_runs(records: DataFrame) -> DataFrame:
    """Return the facilities added to or removed from a place's results between consecutive runs."""
    snapshots = records.groupBy(*UNIT_KEY).agg(F.max("saved_at").alias("saved_at"))
    run_pairs = with_preceding_aggregates(
        snapshots,
        PLACE_KEY,
        ["saved_at", "run_id"],
        latest={"previous_run_id": F.col("run_id")},
    )
    # Each run pair compares two snapshots; a facility found in only one gets that snapshot's change label.
    diff_sides = run_pairs.filter("previous_run_id IS NOT NULL").selectExpr(
        *PLACE_KEY,
        "(run_id, previous_run_id) AS step",
        "stack(2, run_id, 'appeared', previous_run_id, 'vanished') AS (run_id, change)",
    )
    return (
        join_lookup(
            records.select("record_id", *UNIT_KEY, *FACILITY_KEY),
            diff_sides,
            UNIT_KEY,
            "inner",
        )
        .groupBy(*PLACE_KEY, "step", *FACILITY_KEY)
        .agg(
            F.min("record_id").alias("record_id"),
            F.expr("bool_or(change = 'appeared') AS in_later"),
            F.expr("bool_or(change = 'vanished') AS in_earlier"),
        )
        .filter("in_later != in_earlier")
        .selectExpr(
            "record_id",
            "if(in_later, 'appeared', 'vanished') AS change",
            *PLACE_KEY,
            "step.*",
            *FACILITY_KEY,
        )
    )
