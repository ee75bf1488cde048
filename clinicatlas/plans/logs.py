"""Jobs that process collector log files."""

from pyspark.sql import DataFrame, SparkSession

from clinicatlas.concurrency import run_concurrently
from clinicatlas.operators import logs
from clinicatlas.sources.scratch import resolve_output_folder, materialize
from clinicatlas.sources.stored import publish
from clinicatlas.sources.tables import read_table


def log_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble log lines into the ``log_events`` table, and write orphan lines to ``stray_lines``."""
    folder = resolve_output_folder(spark, output_dir)
    log_lines = read_table(spark, data_dir, "log_lines")
    continuations = materialize(logs.get_continuation_lines(log_lines))
    events, _ = run_concurrently(
        spark,
        lambda: publish(
            logs.assemble_events(log_lines, continuations), f"{folder}/log_events"
        ),
        lambda: publish(logs.stray_lines(continuations), f"{folder}/stray_lines"),
    )
    return events


def log_work_row_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each work-list row's processing time and outcome from the logs."""
    return logs.summarize_turns(read_table(spark, data_dir, "log_lines"))


def approx_frequent_errors(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Find the most frequent error messages in the logs."""
    return logs.find_frequent_errors(
        read_table(spark, data_dir, "log_lines"), min_support
    )
