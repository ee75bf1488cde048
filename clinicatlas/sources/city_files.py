"""Per-city CSV exports: one file per accepted search, with State, City and the 14 fields as columns."""

import csv
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicatlas.operators.flat import HEADERS
from clinicatlas.sources import csv_format, files
from clinicatlas.sources.scratch import materialize
from clinicatlas.sources.stored import SnapshotTable, VersionedFolder

_INDEX_SCHEMA = "search_page_id bigint, start_no int, run_id bigint, country string, export_name string, file_path string"
# A file's contents are identified by its page and the run attempt (start_no) that wrote the rows.
_FILE_VERSION_KEY = ["search_page_id", "start_no"]
_MAX_NAME_LENGTH = 150
_WRITE_OPTIONS = csv_format.WRITE_OPTIONS | {"header": "false"}
# Each version is sharded across this many folders, so tasks rarely write to the same one concurrently.
_NUM_SHARDS = 256
_FILES_PER_TASK = 5000
# A task yields a batch to Spark once its buffer reaches either the row or the character limit.
_BATCH_ROWS = 2000
_BATCH_CHARACTERS = 8 * 2**20
_MAX_STRING_LENGTH = 2**31 - 1


class CityFiles:
    """The CSV files under ``<root>/city_files`` and the ``index`` table used to look them up by export name.

    Each path contains the sanitized export name and the page id, so duplicate names and slashes are safe.
    A file holds the rows of one search results page and is rewritten only when those rows are rewritten.

    There are many small files, so on a local or mounted file system tasks open them directly by path,
    avoiding directory listings. Other storage goes through Spark's own writer and reader, which
    require one partition folder per file and a full file listing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._mount = files.resolve_local_path(spark, root)
        self._files = VersionedFolder(spark, f"{root}/city_files")
        self._index = SnapshotTable(
            spark, f"{root}/city_files/index", schema=StructType.fromDDL(_INDEX_SCHEMA)
        )

    def index(self) -> DataFrame:
        """Return one row per current file, with its ``export_name`` and root-relative ``file_path``."""
        return self._index.read()

    def update(self, pages: DataFrame, flat_rows: DataFrame) -> None:
        """Sync the files with ``pages`` (index rows without ``file_path``). Empty pages get a header-only file."""
        index = self.index()
        pages = materialize(
            pages.select(index.columns[:-1]).join(
                index.select(*_FILE_VERSION_KEY, "file_path"), _FILE_VERSION_KEY, "left"
            )
        )
        new_pages = pages.filter("file_path IS NULL").drop("file_path")
        if not new_pages.isEmpty():
            written_pages = new_pages.join(
                self._write(new_pages, flat_rows), "search_page_id"
            )
            self._index.write(
                pages.filter("file_path IS NOT NULL").unionByName(written_pages)
            )
        elif pages.count() != index.count():
            self._index.write(pages)

    def _write(self, pages: DataFrame, flat_rows: DataFrame) -> DataFrame:
        """Write one file per page and return each ``search_page_id`` with its ``file_path``."""
        sanitized_name = F.right(
            F.regexp_replace("export_name", "[^A-Za-z0-9_]+", "-"),
            F.lit(_MAX_NAME_LENGTH),
        )
        export_names = pages.select(
            "search_page_id",
            F.concat_ws(".", sanitized_name, "search_page_id").alias("export"),
        )
        header_rows = export_names.select(
            "*",
            F.lit(0).alias("pos"),
            *(F.lit(header).alias(name) for name, header in HEADERS.items()),
        )
        rows = header_rows.union(
            flat_rows.join(export_names, "search_page_id").select(header_rows.columns)
        )
        rows = rows.withColumn(
            "shard", F.pmod(F.xxhash64("export"), F.lit(_NUM_SHARDS))
        )
        rows = rows.repartition("export").sortWithinPartitions("shard", "export", "pos")
        write = self._write_mounted if self._mount else self._write_remote
        return write(rows, self._files.next_version())

    def _write_mounted(self, rows: DataFrame, version: int) -> DataFrame:
        folder = self._files.folder(version).removeprefix(f"{self._root}/")
        lines = rows.select(
            "search_page_id",
            F.concat(
                F.lit(f"{folder}/shard="),
                "shard",
                F.lit("/export="),
                "export",
                F.lit(".csv"),
            ).alias("file_path"),
            F.to_csv(F.struct(*HEADERS), _WRITE_OPTIONS).alias("line"),
        )
        written_files = materialize(
            lines.mapInArrow(
                partial(_write_files, self._mount),
                "search_page_id bigint, file_path string",
            )
        )
        self._files.mark(version)
        return written_files

    def _write_remote(self, rows: DataFrame, version: int) -> DataFrame:
        folder = self._files.folder(version)
        writer = rows.select("shard", "export", *HEADERS).write
        writer.options(**_WRITE_OPTIONS).partitionBy("shard", "export").csv(folder)

        written_files = self._spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True
        )
        path = files.relative_file_path(self._spark, self._root)
        page_id = F.regexp_extract(path, r"\.(-?[0-9]+)/[^/]*\z", 1).cast("bigint")
        return written_files.select(
            page_id.alias("search_page_id"), path.alias("file_path")
        )

    def read(self) -> DataFrame:
        """Return one row per CSV record in the current files. The header is ``row_no`` 0; ``cells`` has no nulls."""
        rows = self._read_mounted() if self._mount else self._read_remote()
        return rows.select(
            "search_page_id",
            "row_no",
            "run_id",
            "country",
            "export_name",
            "file_path",
            "cells",
        )

    def _read_mounted(self) -> DataFrame:
        index = self.index()
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism,
            index.count() // _FILES_PER_TASK,
        )
        return index.repartition(num_partitions, "file_path").mapInArrow(
            partial(_read_files, self._mount),
            f"{_INDEX_SCHEMA}, row_no int, cells array<string>",
        )

    def _read_remote(self) -> DataFrame:
        version_folders = (
            self.index()
            .select(F.substring_index("file_path", "/", 2))
            .distinct()
            .collect()
        )
        rows = self._spark.read.options(
            **csv_format.QUOTING, lineSep="\n", recursiveFileLookup=True
        ).csv(
            [f"{self._root}/{folder}" for (folder,) in version_folders],
            ", ".join(f"{name} string" for name in HEADERS),
        )
        # Each file is read by a single task, so the generated ids preserve its record order.
        numbered_rows = rows.select(
            files.relative_file_path(self._spark, self._root).alias("file_path"),
            F.monotonically_increasing_id().alias("number"),
            F.array(*(F.coalesce(name, F.lit("")) for name in HEADERS)).alias("cells"),
        )
        row_no = (
            F.row_number().over(Window.partitionBy("file_path").orderBy("number")) - 1
        )
        return numbered_rows.withColumn("row_no", row_no).join(
            self.index(), "file_path"
        )


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write CSV lines, which must arrive grouped by file, and yield each file's page id and path.

    Each file is written to a temporary path and renamed atomically, so failed or retried tasks are safe.
    """
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    temp_name = f".draft-{uuid.uuid4().hex}"
    written_files = []
    for (page_id, file_path), file_rows in groupby(rows, itemgetter(0, 1)):
        path = Path(root, file_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = path.with_name(temp_name)
        with open(temp_path, "x", encoding="utf-8", newline="") as file:
            file.writelines(f"{line}\n" for _, _, line in file_rows)
        temp_path.replace(path)
        written_files.append({"search_page_id": page_id, "file_path": file_path})
        if len(written_files) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(written_files)
            written_files = []
    if written_files:
        yield pa.RecordBatch.from_pylist(written_files)


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each indexed file and emit one row per CSV record: the index columns, ``row_no`` and ``cells``."""
    csv.field_size_limit(_MAX_STRING_LENGTH)
    for index_batch in batches:
        records, char_count = [], 0
        for file_idx, file_path in enumerate(index_batch["file_path"].to_pylist()):
            with open(Path(root, file_path), encoding="utf-8", newline="") as file:
                for row_no, cells in enumerate(csv.reader(file)):
                    records.append((file_idx, row_no, cells))
                    char_count += sum(map(len, cells))
                    if len(records) == _BATCH_ROWS or char_count >= _BATCH_CHARACTERS:
                        yield _with_index_columns(records, index_batch)
                        records, char_count = [], 0
        if records:
            yield _with_index_columns(records, index_batch)


def _with_index_columns(
    records: list[tuple], index_batch: pa.RecordBatch
) -> pa.RecordBatch:
    file_indices, row_numbers, cells = zip(*records)
    record_columns = [
        pa.array(row_numbers, pa.int32()),
        pa.array(cells, pa.list_(index_batch["file_path"].type)),
    ]
    return pa.record_batch(
        [*index_batch.take(pa.array(file_indices)).columns, *record_columns],
        [*index_batch.schema.names, "row_no", "cells"],
    )
