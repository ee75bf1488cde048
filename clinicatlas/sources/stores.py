"""Persistent tables that jobs maintain across invocations."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicatlas.concurrency import run_concurrently
from clinicatlas.operators import archive, facilities, flat
from clinicatlas.operators import work_list as work
from clinicatlas.operators.joins import KeySet, join_lookup
from clinicatlas.schemas import FACILITY_KEY, FIELDS, PLACE_KEY, TABLE_SCHEMAS
from clinicatlas.sources.scratch import cached, materialize
from clinicatlas.sources.stored import (
    DailyTable,
    KeyedTable,
    SnapshotTable,
    VersionedTable,
)


class WorkListStore:
    """The live work list and its versioned backups."""

    def __init__(self, spark: SparkSession, path: str):
        schema_ddl = TABLE_SCHEMAS["work_list"]
        self._live = SnapshotTable(
            spark, f"{path}/live", schema=StructType.fromDDL(schema_ddl)
        )
        self._backups = SnapshotTable(
            spark,
            f"{path}/backups",
            schema=StructType.fromDDL(f"{schema_ddl}, sheet string"),
            partition_by=["sheet"],
        )

    def exists(self) -> bool:
        return self._live.exists()

    def read(self, initial: DataFrame | None = None) -> DataFrame:
        """Read the live work list, falling back to ``initial`` if none has been written yet."""
        return (
            initial if initial is not None and not self.exists() else self._live.read()
        )

    def replace(self, work_list: DataFrame) -> None:
        """Atomically replace the live work list with ``work_list``."""
        self._live.write(work.fill_null_cells(work_list.select(*work.COLUMNS)))

    def back_up(self, work_list: DataFrame) -> int:
        """Write a backup partitioned by country and return its version."""
        rows = work.fill_null_cells(work_list.select(*work.COLUMNS))
        return self._backups.write(
            rows.withColumn("sheet", _sheet_partition_value(F.col("country")))
        )

    def backup(self, version: int, country: str | None = None) -> DataFrame:
        """Read a committed backup. If ``country`` is given, only that partition is scanned."""
        rows = self._backups.read(version)
        if country is not None:
            rows = rows.filter(
                F.col("sheet").eqNullSafe(_sheet_partition_value(F.lit(country)))
            )
        return rows.drop("sheet")

    def restore(self, version: int) -> None:
        """Restore the live work list from a backup. Raises ``FileNotFoundError`` for an uncommitted backup."""
        self.replace(self.backup(version))


def _sheet_partition_value(country: Column) -> Column:
    """Encode ``country`` as a path-safe partition value. Spark stores an empty partition value as null."""
    return F.nullif(F.url_encode(country), F.lit(""))


class PageStore:
    """Deduplicated pages, partitioned by capture day. Valid pages go to the store and the rest to quarantine."""

    _PAGE = ["page_id", "source"]

    def __init__(self, spark: SparkSession, path: str):
        self._pages = VersionedTable(
            spark, path, partition_by=["area", "capture_day"], gather=False
        )
        # Only pages that were delivered more than once need a row in the copies table.
        copies_schema = StructType.fromDDL(
            "page_id bigint, source string, copies bigint"
        )
        self._copies = KeyedTable(
            spark, f"{path}/copies", self._PAGE, schema=copies_schema
        )

    def add(self, captures: DataFrame) -> None:
        """Update copy counts from validated captures, then append new pages to store and quarantine in one write."""
        rows = captures.withColumn(
            "area", F.expr("if(verdict = 'stored', 'store', 'quarantine')")
        )
        self._pages.schema = rows.schema
        previous_counts = self.inventory().select(
            *self._PAGE, F.col("copies").alias("copies_before")
        )
        counts = materialize(
            rows.groupBy(*self._PAGE)
            .agg(F.count("*").alias("copies"))
            .join(previous_counts, self._PAGE, "left")
        )
        changed_counts = counts.filter("copies != nvl(copies_before, 1)")
        new_pages = counts.filter("copies_before IS NULL")
        if not changed_counts.isEmpty():
            self._copies.upsert(changed_counts.drop("copies_before"))
        if not new_pages.isEmpty():
            self._pages.write(self._once_each(rows, new_pages))

    def _once_each(self, rows: DataFrame, new: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` to one per page in ``new``. HTML is shuffled at most once, and usually not at all."""
        duplicate_keys = KeySet(
            new.filter("copies > 1").select(*self._PAGE), stored=True
        )
        new_keys = (
            KeySet(new.select(*self._PAGE), stored=True)
            if self._pages.exists()
            else None
        )
        if not (new_keys or duplicate_keys).small:
            return (
                rows.dropDuplicates(self._PAGE)
                .join(new, self._PAGE, "left_semi")
                .select(rows.columns)
            )
        rows = new_keys.pick(rows) if new_keys else rows
        return duplicate_keys.skip(rows).union(
            duplicate_keys.pick(rows).dropDuplicates(self._PAGE)
        )

    def inventory(self) -> DataFrame:
        """Return all pages without ``html``, each with its ``copies`` count from the last load that contained it."""
        return (
            self.read()
            .drop("html")
            .join(self._copies.read(), self._PAGE, "left")
            .fillna({"copies": 1})
        )

    def read(self, area: str | None = None) -> DataFrame:
        """Read all pages, optionally filtered by ``area`` (``store`` or ``quarantine``)."""
        rows = self._pages.read()
        return rows if area is None else rows.filter(F.col("area") == area)


class LocationArchive:
    """The archive of raw location arrays, partitioned by day."""

    _COLUMNS = (
        "day date, place_key string, captured_at timestamp, page_id bigint, modified_at timestamp, "
        "file_path string, entry_count int, locations string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._days = DailyTable(
            spark, path, schema=StructType.fromDDL(self._COLUMNS), sort_by=["place_key"]
        )
        loaded_files_schema = StructType.fromDDL(
            "file_path string, file_day date, modified_at timestamp"
        )
        self._loaded_files = VersionedTable(
            spark, f"{path}/loaded_files", schema=loaded_files_schema
        )

    def exists(self) -> bool:
        return self._days.exists()

    def read(self) -> DataFrame:
        return self._days.read()

    def upsert(self, values: DataFrame) -> None:
        """Upsert ``values``, reading and rewriting only the affected day partitions."""
        if not self.exists():
            self._days.write(archive.get_latest_values(values))
            return
        with cached(values):
            days = values.agg(F.collect_set("day")).first()[0]
            if days:
                self._days.write(
                    archive.get_latest_values(values.unionByName(self._days.read(days)))
                )

    def upsert_with_files(self, values: DataFrame, archive_files: DataFrame) -> None:
        """Upsert ``values`` along with values from collector files added or modified since the last load."""
        file_key = self._loaded_files.schema.names
        new_files = archive_files.select(*file_key)
        if self._loaded_files.exists():
            new_files = materialize(
                new_files.join(self._loaded_files.read(), file_key, "left_anti")
            )
            parsed_files = KeySet(new_files.select("file_path")).pick_and_read(
                archive_files, "file_path", archive.parse_archive_files
            )
        else:
            parsed_files = archive.parse_archive_files(archive_files)
        self.upsert(values.unionByName(archive.extract_file_values(parsed_files)))
        # If the job fails before this write, the next call merges the same files again, which is idempotent.
        self._loaded_files.write(new_files)


class FlatExport:
    """Flat CSV export of facilities. Re-exporting a run replaces only that run.

    The files contain State, City and the 14 fields, followed by metadata columns that locate each row.
    To avoid one small file per city, cities are hash-partitioned into shards of about ``shard_rows``
    rows. The small ``runs`` table records the version and shard count of each run.
    """

    _LOCATORS = "record_id bigint, run_id bigint, export_name string, country string, searched_city string, pos int"
    _CITY = ("run_id", "country", "state", "searched_city")
    _FIELD_NAMES = {header: name for name, header in flat.HEADERS.items()}

    def __init__(self, spark: SparkSession, path: str, shard_rows: int = 250_000):
        fields_ddl = ", ".join(f"`{header}` string" for header in flat.HEADERS.values())
        self._spark, self._shard_rows = spark, shard_rows
        self._runs = VersionedTable(
            spark,
            f"{path}/runs",
            schema=StructType.fromDDL("run_id bigint, shards int"),
        )
        self._rows = VersionedTable(
            spark,
            path,
            schema=StructType.fromDDL(f"{fields_ddl}, {self._LOCATORS}, shard int"),
            partition_by=["shard"],
            sort_by=["run_id", "country", "State", "searched_city", "pos"],
            file_format="csv",
        )

    def _versions(self) -> list[int]:
        return [
            version
            for version in self._runs.versions()
            if self._rows.is_complete(version)
        ]

    def write(self, records: DataFrame) -> None:
        """Deduplicate, flatten and export ``records``, which must contain complete runs."""
        num_shards = max(
            math.ceil(records.count() / self._shard_rows),
            self._spark.sparkContext.defaultParallelism,
        )
        export_columns = {
            "export_name": flat.export_name("saved_at"),
            "searched_city": F.col("city"),
        }
        rows = flat.flatten(
            facilities.deduplicate_records(records).withColumns(export_columns)
        )
        rows = rows.withColumn(
            "shard", F.pmod(F.hash(*self._CITY), num_shards)
        ).withColumnsRenamed(flat.HEADERS)
        version = max(self._rows.next_version(), self._runs.next_version())
        run_concurrently(
            self._spark,
            lambda: self._rows.write(rows.select(*self._rows.schema.names), version),
            lambda: self._runs.write(
                records.select("run_id", F.lit(num_shards).alias("shards")).distinct(),
                version,
            ),
        )

    def read(self) -> DataFrame:
        versions = self._versions()
        rows = self._rows.read_numbered(versions)
        if len(versions) > 1:
            latest_versions = (
                self._runs.read_numbered(versions)
                .groupBy("run_id")
                .agg(F.max("version").alias("version"))
            )
            rows = KeySet(latest_versions.select("version", "run_id")).pick(rows)
        return rows.drop("version").withColumnsRenamed(self._FIELD_NAMES)

    def read_city(self, run_id: int, country: str, state: str, city: str) -> DataFrame:
        """Read one run's rows for a searched city, in listing order. Scans only one shard of one version."""
        key_values = [
            F.lit(run_id).cast("bigint"),
            F.lit(country),
            F.lit(state),
            F.lit(city),
        ]
        exports = self._runs.read_numbered(self._versions()).filter(
            F.col("run_id") == run_id
        )
        latest = (
            exports.orderBy(F.desc("version"))
            .select("version", F.pmod(F.hash(*key_values), "shards"))
            .first()
        )
        rows = (
            self._rows.read_partition(latest[0], f"shard={latest[1]}")
            if latest
            else self._rows.read_versions([])
        )
        rows = rows.withColumnsRenamed(self._FIELD_NAMES)
        for column, value in zip(self._CITY, key_values):
            rows = rows.filter(F.col(column) == value)
        return rows.orderBy("pos", "record_id").select(*flat.HEADERS)


class FacilityDirectory:
    """One current row per facility, built incrementally from loads that may arrive in any order.

    A narrow ledger of processed records is used to deduplicate records and make loads idempotent.
    """

    _SIGHTING = ("record_id", "saved_at", *FACILITY_KEY, *PLACE_KEY)
    _CURRENT = ("record_id", "country", "state", *FIELDS)

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = VersionedTable(spark, f"{path}/sightings")
        self._facilities = KeyedTable(spark, f"{path}/facilities", FACILITY_KEY)

    def read(self) -> DataFrame:
        return self._facilities.read()

    def load(self, records: DataFrame) -> None:
        """Upsert the facilities that appear in ``records``. An interrupted load must be rerun."""
        incoming_sightings = records.select(*self._SIGHTING).distinct()
        existing_sightings = incoming_sightings.limit(0)
        candidates = records.select(*self._CURRENT, "saved_at")
        if self._ledger.exists():
            affected_keys = KeySet(records.select(*FACILITY_KEY))
            existing_sightings = affected_keys.pick(self._ledger.read())
            if self._facilities.exists():
                existing_facilities = self._facilities.read(affected_keys).selectExpr(
                    *self._CURRENT, "last_seen AS saved_at"
                )
                candidates = candidates.unionByName(existing_facilities)
        new_sightings = self._ledger.read_versions(
            [
                self._ledger.write(
                    incoming_sightings.join(
                        existing_sightings, "record_id", "left_anti"
                    )
                )
            ]
        )
        current_records = facilities.get_current_records(candidates).drop("saved_at")
        self._facilities.upsert(
            join_lookup(
                current_records,
                facilities.aggregate_sightings(
                    existing_sightings.unionByName(new_sightings)
                ),
                FACILITY_KEY,
            )
        )
