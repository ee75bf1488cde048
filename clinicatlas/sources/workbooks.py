"""Read manually maintained work lists from a directory tree of workbooks with one sheet per country.

A workbook is a directory whose name ends in ``input.xlsx``, and a sheet is a ``<country>.csv`` file in
it. Characters that are invalid in a file name, or that would hide a sheet from Spark (a leading ``_``
or ``.``), are percent-encoded; a lone ``%`` encodes the empty name.
"""

import re
from collections.abc import Iterable
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicatlas.operators.work_list import COLUMNS, WORKBOOK_SUFFIX, fill_null_cells
from clinicatlas.sources import csv_format, files

SHEET_COLUMNS = {
    "row_id": "bigint",
    "row_no": "int",
    "City": "string",
    "State": "string",
    "Data": "string",
}

_SHEET_PATH_PATTERN = rf"(?s)^(.*{re.escape(WORKBOOK_SUFFIX)})/(?:%|([^/]*))\.csv\z"
_MAX_SHEETS_IN_ERROR = 5


class WorkListError(ValueError):
    """The work list is missing or malformed."""


def read_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the sheets of all workbooks under ``root`` into a single work list.

    Raises ``WorkListError`` if no workbook is found, or if a sheet's header does not match ``SHEET_COLUMNS``.
    """
    sheet_paths = find_files(spark, root, f"*{WORKBOOK_SUFFIX}", "*.csv")
    require_valid_headers(
        _check_sheet_headers(spark, root, sheet_paths), root, SHEET_COLUMNS
    )
    df = _with_sheet_names(
        _read_sheet_lines(
            spark, root, sheet_paths, SHEET_COLUMNS, header=True, mode="FAILFAST"
        )
    )
    return fill_null_cells(
        df.toDF(*(name.lower() for name in df.columns)).select(*COLUMNS)
    )


def find_files(
    spark: SparkSession, root: str, dir_pattern: str, file_pattern: str
) -> list[str]:
    """Return the relative paths of work-list files under ``root`` that match both glob patterns.

    Spark's own file listing would skip directories such as ``_old``. Raises ``WorkListError`` if nothing
    matches, or if a matching file's name starts with ``_`` or ``.``, because Spark cannot read such files.
    """
    if not files.exists(spark, root):
        raise WorkListError(f"There is no folder {root} to read workbooks from.")
    split_paths = [path.rpartition("/") for path in sorted(files.walk(spark, root))]
    matches = [
        parts
        for parts in split_paths
        if fnmatchcase(parts[0], dir_pattern) and fnmatchcase(parts[2], file_pattern)
    ]
    if not matches:
        raise WorkListError(
            f"No workbook whose name ends in {WORKBOOK_SUFFIX!r} was found below {root}."
        )
    if hidden_paths := [
        "".join(parts) for parts in matches if parts[2].startswith(("_", "."))
    ]:
        examples = ", ".join(hidden_paths[:_MAX_SHEETS_IN_ERROR])
        raise WorkListError(
            f"Spark cannot read a file whose name begins with _ or a dot; rename {examples}."
        )
    return ["".join(parts) for parts in matches]


def _read_sheet_lines(
    spark: SparkSession,
    root: str,
    sheet_paths: list[str],
    columns: dict[str, str],
    **options,
) -> DataFrame:
    lines = spark.read.csv(
        [files.escape_glob(f"{root}/{path}") for path in sheet_paths],
        schema=", ".join(f"{name} {data_type}" for name, data_type in columns.items()),
        recursiveFileLookup=True,
        **csv_format.QUOTING,
        **options,
    )
    return lines.withColumn("sheet", files.relative_file_path(spark, root))


def _with_sheet_names(df: DataFrame) -> DataFrame:
    source_file, country = (
        files.percent_decode(F.regexp_extract("sheet", _SHEET_PATH_PATTERN, group))
        for group in (1, 2)
    )
    return df.withColumns({"source_file": source_file, "country": country})


def _check_sheet_headers(
    spark: SparkSession, root: str, sheet_paths: list[str]
) -> DataFrame:
    lines = _read_sheet_lines(
        spark, root, sheet_paths, dict.fromkeys(SHEET_COLUMNS, "string"), header=False
    )
    is_header = F.expr(" AND ".join(f"{name} <=> '{name}'" for name in SHEET_COLUMNS))
    # Each sheet is read by a single task, so the generated IDs follow line order.
    numbered_lines = lines.withColumn("number", F.monotonically_increasing_id())
    header_checks = numbered_lines.groupBy("sheet").agg(
        F.min_by(is_header, "number").alias("headed")
    )
    all_sheets = spark.createDataFrame(pa.table({"sheet": sheet_paths}))
    return _with_sheet_names(
        all_sheets.join(header_checks, "sheet", "left").fillna({"headed": False})
    )


def require_valid_headers(sheets: DataFrame, root: str, headers: Iterable[str]) -> None:
    """Raise ``WorkListError`` if ``sheets`` is empty or any sheet has an invalid header (``headed`` is false)."""
    invalid_first = sheets.orderBy("headed", "source_file", "country").take(
        _MAX_SHEETS_IN_ERROR
    )
    if not invalid_first:
        raise WorkListError(
            f"No workbook whose name ends in {WORKBOOK_SUFFIX!r} was found below {root}."
        )
    invalid_sheets = [
        f"{sheet.source_file}/{sheet.country}"
        for sheet in invalid_first
        if not sheet.headed
    ]
    if invalid_sheets:
        raise WorkListError(
            f"A sheet must be headed {', '.join(headers)}; refused: {', '.join(invalid_sheets)}."
        )
