"""Streaming jobs that incrementally update tables from collector attempts, records and log lines."""

from pyspark.sql import DataFrame, SparkSession

from clinicatlas.operators import attempts, facilities, logs
from clinicatlas.schemas import FACILITY_KEY, UNIT_KEY
from clinicatlas.sources.scratch import resolve_output_folder
from clinicatlas.sources.stored import KeyedTable
from clinicatlas.sources.tables import FILES_PER_BATCH, stream_table
from clinicatlas.streaming.runner import (
    KeyHistory,
    process_available_batches,
    upsert_stream,
)
from clinicatlas.streaming.sessions import SessionStore


def stream_work_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the status per run and place into ``work_status/statuses`` as attempts arrive."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/work_status"
    search_attempts = stream_table(
        spark, data_dir, "search_attempts", files_per_batch
    ).drop("collector", "loaded_at")
    history = KeyHistory(
        search_attempts,
        f"{job_dir}/attempts",
        UNIT_KEY,
        attempts.get_candidate_attempts,
    )

    def compute_statuses(attempts_df: DataFrame) -> DataFrame:
        return attempts.decide_statuses(attempts_df).select(
            *UNIT_KEY, "status", "attempts_used", "finished"
        )

    statuses = KeyedTable(
        spark,
        f"{job_dir}/statuses",
        UNIT_KEY,
        schema=compute_statuses(history.nothing()).schema,
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        statuses.upsert(compute_statuses(history.update(batch_df)))

    process_available_batches(
        history.stream(search_attempts), job_dir, upsert_batch, mode="update"
    )
    return statuses.read()


def stream_outcome_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count search outcomes per country and one-hour sliding window in ``outcome_windows/windows`` to detect outages."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/outcome_windows"
    window_counts = attempts.count_outcomes_by_window(
        stream_table(spark, data_dir, "search_attempts", files_per_batch)
    )
    return upsert_stream(window_counts, job_dir, "windows", ["window_start", "country"])


def stream_facility_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the current row for each facility into ``facility_master/facilities`` as records arrive."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/facility_master"
    contacts = facilities.get_current_contacts(
        stream_table(spark, data_dir, "facility_records", files_per_batch)
    )
    return upsert_stream(contacts, job_dir, "facilities", FACILITY_KEY)


def stream_collector_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each collector's activity into ``collector_sessions/sessions`` as log lines arrive.

    The stream aggregates activity into 30-minute slots. Each batch rebuilds the sessions in or adjacent
    to its changed slots, so a late-arriving log line can merge two sessions.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/collector_sessions"
    changed_slots = logs.aggregate_activity_slots(
        stream_table(spark, data_dir, "log_lines", files_per_batch)
    )
    sessions = SessionStore(spark, job_dir, changed_slots.schema)
    process_available_batches(
        changed_slots,
        job_dir,
        lambda batch_df, _: sessions.update(batch_df),
        mode="update",
    )
    return sessions.read()
