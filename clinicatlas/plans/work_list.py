"""Jobs that process the work list and the search attempts reported by collectors."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicatlas.concurrency import run_concurrently
from clinicatlas.operators import attempts
from clinicatlas.operators import work_list as work
from clinicatlas.operators.listings import read_listings
from clinicatlas.schemas import PLACE_KEY
from clinicatlas.sources.scratch import resolve_output_folder, materialize
from clinicatlas.sources.stores import WorkListStore
from clinicatlas.sources.tables import read_table

# Target workbook for cities added from the gazetteer.
GAZETTEER_WORKBOOK = f"gazetteer_{work.WORKBOOK_SUFFIX}"


def _open_store(spark: SparkSession, output_dir: str | None) -> WorkListStore:
    return WorkListStore(spark, f"{resolve_output_folder(spark, output_dir)}/work_list")


def _read_reported_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return attempts.decide_statuses(
        attempts.deduplicate_attempts(read_table(spark, data_dir, "search_attempts"))
    )


def pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending work-list rows, numbered in sheet order."""
    return work.build_queue(read_table(spark, data_dir, "work_list"))


def work_list_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the work-list rows by status, per state, per country and overall."""
    return work.progress(read_table(spark, data_dir, "work_list"))


def archive_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places that would overwrite each other in the archive because its key omits the country."""
    return work.find_key_collisions(read_table(spark, data_dir, "work_list"))


def attempt_resolution(
    spark: SparkSession, data_dir: str, unanswered: str | None = attempts.NOT_FOUND
) -> DataFrame:
    """Resolve search attempts to one status per run and place.

    With ``unanswered=None``, a search with only refused or failed attempts sets no status.
    """
    return attempts.resolve_attempts(
        read_table(spark, data_dir, "search_attempts"), unanswered=unanswered
    )


def work_list_status_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge collector-reported statuses into the stored ``work_list``, and return its rows with a change flag."""
    store = _open_store(spark, output_dir)
    live_list = store.read(initial=read_table(spark, data_dir, "work_list"))
    merged = materialize(
        work.apply_statuses(live_list, _read_reported_decisions(spark, data_dir))
    )
    store.replace(merged)
    return merged.selectExpr(
        "row_id",
        *PLACE_KEY,
        "old_data",
        "data",
        "run_id",
        "data != old_data AS changed",
    )


def work_list_after_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive statuses for pending rows from the captured search pages, then back up and update ``work_list``."""
    store = _open_store(spark, output_dir)
    live_list = store.read(initial=read_table(spark, data_dir, "work_list"))
    listings = read_listings(read_table(spark, data_dir, "search_pages"))
    updated = work.apply_statuses(
        live_list, attempts.decide_statuses(attempts.pages_as_attempts(listings))
    )
    updated, _ = run_concurrently(
        spark, lambda: materialize(updated), lambda: store.back_up(live_list)
    )
    store.replace(updated)
    return updated.select(
        "row_id", "source_file", *PLACE_KEY, "old_data", "data", "run_id"
    )


def work_list_backup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a recovery drill: back up, merge reported statuses, back up again, and restore the first backup.

    Returns both backups (``v1``, ``v2``) and the ``live`` list as stored after the restore.
    """
    store = _open_store(spark, output_dir)
    store.replace(read_table(spark, data_dir, "work_list"))
    first_version = store.back_up(store.read())
    store.replace(
        work.apply_statuses(store.read(), _read_reported_decisions(spark, data_dir))
    )
    second_version = store.back_up(store.read())
    store.restore(first_version)
    snapshots = {
        "v1": store.backup(first_version),
        "v2": store.backup(second_version),
        "live": store.read(),
    }
    labelled_snapshots = [
        df.select(F.lit(name).alias("snapshot"), *work.COLUMNS)
        for name, df in snapshots.items()
    ]
    return reduce(DataFrame.union, labelled_snapshots)


def work_list_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append missing gazetteer cities to the stored ``work_list`` as pending rows, and return those cities."""
    store = _open_store(spark, output_dir)
    live_list = store.read(initial=read_table(spark, data_dir, "work_list"))
    new_places = materialize(
        work.find_unlisted_places(
            live_list, read_table(spark, data_dir, "place_centres")
        )
    )
    if not store.exists() or not new_places.isEmpty():
        store.replace(
            live_list.unionByName(
                work.as_work_rows(new_places, GAZETTEER_WORKBOOK, existing=live_list)
            )
        )
    return new_places
