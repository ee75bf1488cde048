"""Versioned result tables, stored as numbered folders of standard Spark output.

Each write goes to a new ``version=N`` folder and becomes visible only once Spark has committed it.
Nothing is overwritten, renamed or deleted, so readers always see a consistent snapshot and an
interrupted write cannot corrupt the table. Each table supports only one writer at a time.

The table classes differ only in how a new version is combined with earlier ones.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicatlas.operators.joins import KeySet, join_lookup
from clinicatlas.sources import csv_format, files

_WRITE_OPTIONS = {"csv": csv_format.WRITE_OPTIONS}
_READ_OPTIONS = {"csv": csv_format.READ_OPTIONS}

_VERSION_COLUMN = "version"
_SUCCESS_MARKER = "_SUCCESS"
_BASE_MARKER = "_BASE"
_DAYS_MANIFEST = "_DAYS"


class VersionedFolder:
    """A folder of numbered versions. A version is committed once it contains a ``_SUCCESS`` marker."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={version}"

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return [version for version in self._begun() if self.is_complete(version)]

    def next_version(self) -> int:
        """Return the next version number not used by any write, committed or not."""
        return max(self._begun(), default=0) + 1

    def exists(self) -> bool:
        return any(self.is_complete(version) for version in reversed(self._begun()))

    def is_complete(self, version: int) -> bool:
        return self._has(version, _SUCCESS_MARKER)

    def mark(self, version: int, marker: str = _SUCCESS_MARKER) -> None:
        files.touch(self.spark, f"{self.folder(version)}/{marker}")

    def _begun(self) -> list[int]:
        name_parts = [
            name.partition("=") for name in files.children(self.spark, self.path)
        ]
        return sorted(
            int(value) for column, _, value in name_parts if column == _VERSION_COLUMN
        )

    def _has(self, version: int, marker: str) -> bool:
        return files.exists(self.spark, f"{self.folder(version)}/{marker}")


class VersionedTable(VersionedFolder):
    """A table in which each version appends rows. If ``schema`` is omitted, it is inferred from the files.

    Pass ``gather=False`` to skip rebalancing when the shuffle would cost more than the extra files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        gather: bool = True,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self.file_format = file_format
        self.gather = gather

    def write(self, rows: DataFrame, version: int | None = None) -> int:
        """Write ``rows`` as a new version and return the version number."""
        version = version or self.next_version()
        self.schema = rows.schema
        if self.partition_by and self.gather:
            # Rebalance to avoid small files and to split oversized partitions.
            rows = rows.hint("rebalance", *self.partition_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        (
            rows.write.format(self.file_format)
            .options(**_WRITE_OPTIONS.get(self.file_format, {}))
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.partition_by)
            .save(self.folder(version))
        )
        return version

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the result."""
        return self.read_versions(self.versions())

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read all rows of the given versions."""
        return self.read_numbered(versions).drop(_VERSION_COLUMN)

    def read_numbered(self, versions: Sequence[int]) -> DataFrame:
        """Read all rows of the given versions, including the ``version`` column."""
        return self._scan([self.folder(version) for version in versions])

    def read_partition(self, version: int, partition: str) -> DataFrame:
        """Read one partition of a version, such as ``shard=3``, without listing the others."""
        folder = f"{self.folder(version)}/{partition}"
        return self._scan([folder] if files.exists(self.spark, folder) else []).drop(
            _VERSION_COLUMN
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows in ``folders``, including the ``version`` column."""
        reader = self.spark.read.format(self.file_format).options(
            basePath=self.path, **_READ_OPTIONS.get(self.file_format, {})
        )
        if self.schema is None:
            if not folders:
                raise FileNotFoundError(f"There is no complete table at {self.path}.")
            return reader.load(list(folders))
        schema = StructType(list(self.schema)).add(_VERSION_COLUMN, "long")
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        rows = reader.schema(schema).load(list(folders))
        return rows.select(*schema.names) if self.partition_by else rows


class SnapshotTable(VersionedTable):
    """A table in which each version is a full snapshot that supersedes the previous one."""

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``version``, or the latest by default. Raises ``FileNotFoundError`` for an uncommitted version."""
        committed_versions = self.versions()
        if version is None:
            return self.read_versions(committed_versions[-1:])
        if version not in committed_versions:
            raise FileNotFoundError(f"{self.path} has no complete version {version}.")
        return self.read_versions([version])


class DailyTable(VersionedTable):
    """A table partitioned by ``day``, in which each version replaces only the partitions it contains."""

    def __init__(self, spark: SparkSession, path: str, **options):
        super().__init__(spark, path, partition_by=["day"], **options)

    def write(self, rows: DataFrame, version: int | None = None) -> int:
        """Write a version with a day-to-version manifest, so readers need not search older versions."""
        version = super().write(rows, version)
        files.write_text_atomic(
            self.spark,
            f"{self.folder(version)}/{_DAYS_MANIFEST}",
            json.dumps(self._versions_by_day()),
        )
        return version

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``days``. Files in pruned partitions are not listed."""
        requested_partitions = None if days is None else {f"day={day}" for day in days}
        partitions_by_version = defaultdict(set)
        for partition, version in self._versions_by_day().items():
            if requested_partitions is None or partition in requested_partitions:
                partitions_by_version[version].add(partition)
        folders = []
        for version, partitions in partitions_by_version.items():
            folder = self.folder(version)
            folders += (
                [folder]
                if partitions == self._days_in(version)
                else [f"{folder}/{partition}" for partition in partitions]
            )
        return self._scan(folders).drop(_VERSION_COLUMN)

    def _days_in(self, version: int) -> set[str]:
        return {
            name
            for name in files.children(self.spark, self.folder(version))
            if name.startswith("day=")
        }

    def _versions_by_day(self) -> dict[str, int]:
        versions_by_day = {}
        for version in filter(self.is_complete, reversed(self._begun())):
            if self._has(version, _DAYS_MANIFEST):
                return (
                    json.loads(
                        files.read_text(
                            self.spark, f"{self.folder(version)}/{_DAYS_MANIFEST}"
                        )
                    )
                    | versions_by_day
                )
            versions_by_day = (
                dict.fromkeys(self._days_in(version), version) | versions_by_day
            )
        return versions_by_day


class KeyedTable(VersionedTable):
    """A merge-on-read table in which each version replaces all rows for the keys it contains.

    An upsert writes only a delta. After every ``compact_after`` upserts, the table is compacted into a
    new base version if the deltas together are at least as large as the old base. The cost of compaction
    is therefore bounded by that of the preceding upserts, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 24,
        **options,
    ):
        super().__init__(spark, path, **{"sort_by": keys, **options})
        self.keys = tuple(keys)
        self.compact_after = compact_after

    def upsert(self, rows: DataFrame) -> int:
        """Upsert ``rows``, replacing existing rows with the same keys, and return their version."""
        version = self.write(rows)
        if version % (self.compact_after + 1) == 0:
            *delta_sizes, base_size = (
                files.size(self.spark, self.folder(v)) for v in self._since_base()
            )
            if sum(delta_sizes) >= base_size:
                self.mark(self.write(self.read()), _BASE_MARKER)
        return version

    def read(self, key_filter: KeySet | None = None) -> DataFrame:
        """Read the current rows. If given, ``key_filter`` is applied before versions are merged."""
        versions = self._since_base()
        rows = self.read_numbered(versions)
        if key_filter is not None:
            rows = key_filter.pick(rows)
        if len(versions) > 1:
            latest_versions = rows.groupBy(*self.keys).agg(
                F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)
            )
            rows = join_lookup(
                rows, latest_versions, [*self.keys, _VERSION_COLUMN], "left_semi"
            )
        return rows.drop(_VERSION_COLUMN)

    def _since_base(self) -> list[int]:
        versions = []
        for version in reversed(self._begun()):
            if self.is_complete(version):
                versions.append(version)
                if self._has(version, _BASE_MARKER):
                    break
        return versions


def publish(rows: DataFrame, path: str, **options) -> DataFrame:
    """Write ``rows`` as a new snapshot of the table at ``path`` and read that snapshot back."""
    table = SnapshotTable(rows.sparkSession, path, **options)
    return table.read_versions([table.write(rows)])
