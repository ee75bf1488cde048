"""End-to-end pipeline that builds flat facility tables from the pending work list and captured pages.

A work *unit* is one collector run's searches for one place. Each *batch* (a call to ``DirectoryRun.start``)
processes the new units for places pending in the output folder's live work list, and reprocesses any
completed unit with late-arriving pages. It writes:

- ``work_list``: a backup of the live list, then the list with updated statuses
- ``archive``: the parsed location arrays, by day
- ``facilities``: the flattened rows from accepted results pages
- ``rejects``: the failed pages, with stage and reason
- ``reread``: if any unit was reprocessed, the pages whose earlier rows and rejects are superseded
- ``progress``: the completed units with their status and a digest of their pages
- ``statuses``: the run that set each row's status

Writing ``progress`` commits a batch. Until then its facilities and rejects are not visible to readers,
and the next batch reprocesses its units.

A *round* is the sequence of batches in one pass over the work list. A place that was pending when the round
began remains eligible until the round ends, even if one of its units has already set its status.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicatlas.concurrency import run_concurrently
from clinicatlas.layouts import DETAIL_LAYOUT, SEARCH_LAYOUT, DetailLayout, SearchLayout
from clinicatlas.operators import archive, attempts, audit, enrichment
from clinicatlas.operators import work_list as work
from clinicatlas.operators.details import read_details
from clinicatlas.operators.flat import export_name, flatten
from clinicatlas.operators.joins import KeySet, join_lookup
from clinicatlas.operators.listings import explode_listings, read_listings, searches
from clinicatlas.operators.sequences import latest_per_key
from clinicatlas.plans.work_list import work_list_extend
from clinicatlas.schemas import FIELDS, PLACE_KEY, UNIT_KEY
from clinicatlas.sources.city_files import CityFiles
from clinicatlas.sources.scratch import cached, resolve_output_folder, materialize
from clinicatlas.sources.stored import KeyedTable, VersionedFolder, VersionedTable
from clinicatlas.sources.stores import LocationArchive, WorkListStore
from clinicatlas.sources.tables import read_table, table_exists
from clinicatlas.sources.workbooks import WorkListError

# Default cutoff for the first batch of ``directory_run_resume`` and ``successive_runs``.
FIRST_START_CUTOFF = datetime(2026, 3, 16, tzinfo=UTC)

FLAT_COLUMNS = ("search_page_id", "pos", *UNIT_KEY, *FIELDS)
_PROGRESS_SCHEMA = (
    "run_id bigint, country string, state string, city string, "
    "status string, deciding_attempt_id bigint, decided_at timestamp, pages bigint, digest bigint, "
    "start_no int, redone_in bigint"
)
_STATUSES_SCHEMA = (
    "row_id bigint, data string, pending_data string, run_id bigint, round_no bigint"
)


class DirectoryRun:
    """Incremental pipeline that processes batches into one output folder and reads the committed results."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        search_layout: SearchLayout = SEARCH_LAYOUT,
        detail_layout: DetailLayout = DETAIL_LAYOUT,
    ):
        self._spark = spark
        self._read_listings = partial(read_listings, layout=search_layout)
        self._read_details = partial(read_details, layout=detail_layout)
        self.work_list = WorkListStore(spark, f"{output_dir}/work_list")
        self.archive = LocationArchive(spark, f"{output_dir}/archive")
        sort_cols = ["run_id", "country", "state", "searched_city", "pos"]
        self._facilities = VersionedTable(
            spark, f"{output_dir}/facilities", sort_by=sort_cols
        )
        self._rejects = VersionedTable(spark, f"{output_dir}/rejects")
        self._reread = VersionedTable(spark, f"{output_dir}/reread")
        self._progress = VersionedTable(
            spark, f"{output_dir}/progress", schema=StructType.fromDDL(_PROGRESS_SCHEMA)
        )
        self._statuses = KeyedTable(
            spark,
            f"{output_dir}/statuses",
            ["row_id", "data"],
            schema=StructType.fromDDL(_STATUSES_SCHEMA),
        )
        # Each round is numbered by its initial backup version and marked complete when it ends.
        self._rounds = VersionedFolder(spark, f"{output_dir}/rounds")

    def facilities(self) -> DataFrame:
        """Return the flat facility rows. Files are sorted by run and place for data skipping on those columns."""
        return self._current(self._facilities, F.lit(True), "search_page_id")

    def rejects(self) -> DataFrame:
        """Return the failed pages of completed units."""
        return self._current(
            self._rejects, F.col("stage").isin("search", "listing"), "page_id"
        )

    def progress(self) -> DataFrame:
        """Return each completed unit with its status and the ``start_no`` of the last batch to process it."""
        units = self._progress.read()
        return (
            latest_per_key(units, UNIT_KEY, ["start_no"])
            if self._reread.exists()
            else units
        )

    def statuses(self) -> DataFrame:
        """Return the live work list with the ``run_id`` that set each status (null if no batch in this folder did)."""
        status_runs = self._statuses.read().select("row_id", "data", "run_id")
        return self.work_list.read().join(status_runs, ["row_id", "data"], "left")

    def start(
        self,
        work_list: DataFrame,
        search_pages: DataFrame,
        detail_pages: DataFrame,
        begun_before: datetime | None = None,
        only_runs: DataFrame | None = None,
    ) -> None:
        """Process one batch of outstanding units; ``work_list`` initializes the live list if the folder has none.

        With ``begun_before``, only units whose first search precedes that time are processed, and the round
        stays open. ``only_runs`` limits the round to the runs in its ``run_id`` column.
        """
        live_list = self.work_list.read(initial=work_list)
        if live_list.filter(work.is_in_workbook()).isEmpty():
            raise WorkListError(
                f"There is no work list: no workbook's name ends in {work.WORKBOOK_SUFFIX!r}."
            )
        last_round = self._rounds.next_version() - 1
        round_no = 0 if self._rounds.is_complete(last_round) else last_round
        work_rows = (
            live_list.unionByName(self.work_list.backup(round_no))
            if round_no
            else live_list
        )

        pending_pages = self._results_pages_left(work_rows, search_pages, detail_pages)
        if begun_before is not None:
            pending_pages = pending_pages.filter(F.col("begun_at") < begun_before)
        if only_runs is not None:
            pending_pages = join_lookup(
                pending_pages, only_runs, ["run_id"], "left_semi"
            )
        pending_pages = materialize(pending_pages)
        page_ids = KeySet(pending_pages.select("page_id"), stored=True)

        if page_ids.empty and self._progress.exists():
            # Statuses may still need writing, e.g. if the previous batch was interrupted just before that step.
            changes = self._with_new_statuses(live_list, round_no).filter(
                "data != live_data"
            )
            if not (self.work_list.exists() and changes.isEmpty()):
                round_no = self._back_up(live_list, round_no)
                self._write_statuses(live_list, round_no)
        else:
            (listings, decisions), details, round_no = run_concurrently(
                self._spark,
                lambda: self._resolve_searches(page_ids, search_pages),
                lambda: materialize(
                    page_ids.pick_and_read(
                        detail_pages, "search_page_id", self._read_details
                    )
                ),
                partial(self._back_up, live_list, round_no),
            )
            units = pending_pages.select(
                *UNIT_KEY,
                "pages",
                "digest",
                F.when(F.col("redone"), round_no).alias("redone_in"),
            )
            self._commit(units.distinct(), listings, decisions, details, search_pages)
            self._write_statuses(live_list, round_no)
        if round_no and begun_before is None:
            self._rounds.mark(round_no)

    def _back_up(self, live_list: DataFrame, open_round: int) -> int:
        """Back up the live work list, begin a new round unless one is open, and return the round number."""
        version = self.work_list.back_up(live_list)
        self._rounds.mark(open_round or version, "_BEGUN")
        return open_round or version

    def _results_pages_left(
        self, work_list: DataFrame, search_pages: DataFrame, detail_pages: DataFrame
    ) -> DataFrame:
        """Return the results page IDs and unit metadata for new or changed units, without reading any HTML."""
        # A missing results page is known only through its orphaned detail pages, which must still be rejected.
        search_refs = searches(search_pages).selectExpr(
            "page_id", "page_id AS member", "false AS detail", *UNIT_KEY, "captured_at"
        )
        detail_refs = detail_pages.selectExpr(
            "search_page_id", "page_id", "true", *UNIT_KEY, "NULL"
        )
        refs_by_page = search_refs.union(detail_refs).distinct().groupBy("page_id")
        page_stats = refs_by_page.agg(
            F.min(F.struct("detail", *UNIT_KEY)).alias("owner"),
            F.min("captured_at").alias("begun_at"),
            F.count("*").alias("pages"),
            F.bit_xor(F.xxhash64("detail", "member")).alias("digest"),
        )
        page_stats = materialize(page_stats.select("*", "owner.*").drop("owner"))
        units = page_stats.groupBy(*UNIT_KEY).agg(
            F.min("begun_at").alias("begun_at"),
            F.sum("pages").alias("pages"),
            F.bit_xor("digest").alias("digest"),
        )
        completed_units = self.progress().select(
            *UNIT_KEY, F.struct("pages", "digest").alias("done")
        )
        pending_places = (
            work.filter_pending_rows(work_list)
            .select(*PLACE_KEY, F.lit(True).alias("pending"))
            .distinct()
        )
        units = join_lookup(
            units.filter("begun_at IS NOT NULL").join(
                completed_units, list(UNIT_KEY), "left"
            ),
            pending_places,
            PLACE_KEY,
        )
        pending_units = units.filter(
            "if(done IS NULL, pending, done != struct(pages, digest))"
        )
        pending_units = pending_units.withColumn("redone", F.isnotnull("done")).drop(
            "done", "pending"
        )
        return join_lookup(
            page_stats.select("page_id", *UNIT_KEY), pending_units, UNIT_KEY, "inner"
        )

    def _resolve_searches(
        self, page_ids: KeySet, search_pages: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        listings = materialize(
            page_ids.pick_and_read(search_pages, "page_id", self._read_listings)
        )
        return listings, materialize(
            attempts.decide_statuses(attempts.pages_as_attempts(listings))
        )

    def _commit(
        self,
        units: DataFrame,
        listings: DataFrame,
        decisions: DataFrame,
        details: DataFrame,
        search_pages: DataFrame,
    ) -> None:
        version = max(
            table.next_version()
            for table in (self._facilities, self._rejects, self._reread, self._progress)
        )
        run_concurrently(
            self._spark,
            lambda: self._facilities.write(
                _build_flat_rows(listings, decisions, details), version
            ),
            lambda: self._rejects.write(
                _rejects(listings, details, search_pages), version
            ),
            lambda: self.archive.upsert(archive.extract_page_values(listings)),
        )
        prior_batch_count = len(self._progress.versions())
        if prior_batch_count and not units.filter("redone_in IS NOT NULL").isEmpty():
            processed_pages = listings.selectExpr("true AS is_search", "page_id").union(
                details.selectExpr("false", "page_id")
            )
            self._reread.write(processed_pages, version)
        completed_units = decisions.join(units, list(UNIT_KEY)).withColumn(
            "start_no", F.lit(prior_batch_count + 1)
        )
        self._progress.write(
            completed_units.to(StructType.fromDDL(_PROGRESS_SCHEMA)), version
        )

    def _current(
        self, table: VersionedTable, is_search: Column, page_id_col: str
    ) -> DataFrame:
        """Return a table's committed rows, excluding those superseded when a later batch reprocessed their page."""
        versions = self._progress.versions()
        reread_versions = [
            version for version in versions if self._reread.is_complete(version)
        ]
        if not reread_versions:
            return table.read_versions(versions)
        rereads_by_page = self._reread.read_numbered(reread_versions).groupBy(
            "is_search", F.col("page_id").alias(page_id_col)
        )
        rows = table.read_numbered(versions).withColumn("is_search", is_search)
        rows = join_lookup(
            rows,
            rereads_by_page.agg(F.max("version").alias("reread_in")),
            ["is_search", page_id_col],
        )
        return rows.filter("version >= nvl(reread_in, 0)").drop(
            "version", "is_search", "reread_in"
        )

    def _with_new_statuses(self, live_list: DataFrame, round_no: int) -> DataFrame:
        """Apply the latest decisions to the live work list, keeping each row's previous status as ``live_data``.

        Besides updating pending rows, this revises a status set by an earlier batch if that batch was in the
        same round or if late-arriving pages have changed one of the place's units.
        """
        rows = work.fill_null_cells(live_list).join(
            self._statuses.read().drop("run_id"), ["row_id", "data"], "left"
        )
        is_revisable = F.col("round_no") == round_no
        if self._reread.exists():
            reprocessed_places = (
                self.progress()
                .filter(F.col("redone_in") == round_no)
                .select(*PLACE_KEY, "redone_in")
                .distinct()
            )
            rows = join_lookup(rows, reprocessed_places, PLACE_KEY)
            is_revisable = is_revisable | F.isnotnull("redone_in")
        base_status = F.coalesce(F.when(is_revisable, F.col("pending_data")), "data")
        return work.apply_statuses(
            rows.withColumns({"live_data": F.col("data"), "data": base_status}),
            self.progress(),
        )

    def _write_statuses(self, live_list: DataFrame, round_no: int) -> None:
        """Upsert status lineage before updating the work list, so an interruption leaves no status unattributed."""
        with cached(self._with_new_statuses(live_list, round_no)) as updated:
            lineage_exprs = [
                "row_id",
                "data",
                "old_data AS pending_data",
                "run_id",
                f"{round_no}L AS round_no",
            ]
            self._statuses.upsert(
                updated.filter("run_id IS NOT NULL").selectExpr(*lineage_exprs)
            )
            self.work_list.replace(updated)


def _build_flat_rows(
    listings: DataFrame, decisions: DataFrame, details: DataFrame
) -> DataFrame:
    """Enrich and flatten the records from pages that set their unit's status to ``added``."""
    accepted_pages = decisions.filter(F.col("status") == attempts.ADDED).selectExpr(
        "deciding_attempt_id AS page_id"
    )
    enriched = enrichment.enrich(
        explode_listings(listings.join(accepted_pages, "page_id", "left_semi")), details
    )
    return flatten(enriched.withColumn("searched_city", F.col("city"))).select(
        *FLAT_COLUMNS, "searched_city"
    )


def _rejects(
    listings: DataFrame, details: DataFrame, search_pages: DataFrame
) -> DataFrame:
    return audit.rejects(
        listings,
        details,
        enrichment.orphans(details, explode_listings(listings), search_pages),
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    if not table_exists(spark, data_dir, "work_list"):
        raise WorkListError(f"There is no work list in {data_dir}.")
    return [
        read_table(spark, data_dir, name)
        for name in ("work_list", "search_pages", "detail_pages")
    ]


def directory_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search_layout: SearchLayout = SEARCH_LAYOUT,
    detail_layout: DetailLayout = DETAIL_LAYOUT,
) -> DataFrame:
    """Build and return flat facility rows from the pending work list and captured pages.

    Also updates the folder's work list and archive, and records failed pages. Reruns incrementally process
    new cities, new runs and late-arriving pages, and write nothing if there are none.
    """
    run = DirectoryRun(
        spark, resolve_output_folder(spark, output_dir), search_layout, detail_layout
    )
    run.start(*_read_inputs(spark, data_dir))
    return run.facilities().select(*FLAT_COLUMNS)


def directory_run_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_batch_cutoff: datetime = FIRST_START_CUTOFF,
) -> DataFrame:
    """Run the pipeline in two batches, and return each unit's status, facility row count and batch number."""
    folder = resolve_output_folder(spark, output_dir)
    inputs = _read_inputs(spark, data_dir)
    DirectoryRun(spark, folder).start(*inputs, begun_before=first_batch_cutoff)
    run = DirectoryRun(spark, folder)
    run.start(*inputs)
    row_counts = (
        run.facilities()
        .withColumn("city", F.col("searched_city"))
        .groupBy(*UNIT_KEY)
        .count()
    )
    units = run.progress().join(row_counts, list(UNIT_KEY), "left")
    return units.selectExpr(
        *UNIT_KEY, "status", "nvl(count, 0) AS facility_rows", "start_no"
    )


def successive_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_round_cutoff: datetime = FIRST_START_CUTOFF,
) -> DataFrame:
    """Process the early runs, add missing gazetteer cities, process all runs, and return each work-list row's outcome.

    ``origin`` is the row's source (the input ``list`` or the ``gazetteer``) and ``id`` is its ID in that source.
    ``first_data`` is its status after the first round, and ``facility_rows`` is the final row count for its place.
    """
    folder = resolve_output_folder(spark, output_dir)
    work_list, search_pages, detail_pages = _read_inputs(spark, data_dir)
    early_runs = (
        search_pages.filter(F.col("captured_at") < first_round_cutoff)
        .select("run_id")
        .distinct()
    )
    run = DirectoryRun(spark, folder)
    run.start(work_list, search_pages, detail_pages, only_runs=early_runs)
    first_statuses = (
        run.work_list.read()
        .join(work_list, "row_id", "left_semi")
        .selectExpr("row_id", "data AS first_data")
    )
    work_list_extend(spark, data_dir, folder)
    run.start(work_list, search_pages, detail_pages)

    unlisted_places = work.find_unlisted_places(
        work_list, read_table(spark, data_dir, "place_centres")
    )
    row_counts = (
        run.facilities()
        .withColumn("city", F.col("searched_city"))
        .groupBy(*PLACE_KEY)
        .count()
    )
    rows = join_lookup(
        run.statuses().join(first_statuses, "row_id", "left"),
        unlisted_places.select(*PLACE_KEY, "centre_id"),
        PLACE_KEY,
    )
    return join_lookup(rows, row_counts, PLACE_KEY).selectExpr(
        "nvl2(first_data, 'list', 'gazetteer') AS origin",
        "nvl2(first_data, row_id, centre_id) AS id",
        *PLACE_KEY,
        "first_data",
        "data",
        "run_id",
        "nvl(count, 0) AS facility_rows",
    )


def directory_city_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline, write one CSV file per accepted search to ``city_files``, and return the files' contents."""
    folder = resolve_output_folder(spark, output_dir)
    run = DirectoryRun(spark, folder)
    run.start(*_read_inputs(spark, data_dir))
    accepted_units = run.progress().filter(F.col("status") == attempts.ADDED)
    exports = accepted_units.withColumn("export_name", export_name("decided_at"))
    city_files = CityFiles(spark, folder)
    city_files.update(
        exports.withColumnRenamed("deciding_attempt_id", "search_page_id"),
        run.facilities(),
    )
    return city_files.read()
