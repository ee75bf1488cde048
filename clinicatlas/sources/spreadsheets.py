"""Read Excel files, for which Spark has no built-in data source, into the input table schemas.

An ``.xlsx`` file is a zip archive of XML parts. Python only unzips it; Spark parses the XML and joins
the cells to their sheet names, shared strings and headers. All cells are read as strings.
"""

import io
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicatlas.functions.text import sql_literal
from clinicatlas.operators.flat import HEADERS
from clinicatlas.operators.joins import join_lookup
from clinicatlas.operators.work_list import WORKBOOK_SUFFIX, fill_null_cells
from clinicatlas.sources import files
from clinicatlas.sources.scratch import materialize
from clinicatlas.sources.workbooks import find_files, require_valid_headers

_SHEET_KEY = ["file_path", "sheet"]
_WORK_HEADERS = {"city": "City", "state": "State", "data": "Data"}

# Schemas for the required subset of Office Open XML; a leading _ marks an attribute.
_TEXT_TYPE = "struct<t:string, r:array<struct<t:string>>>"
_CELL_TYPE = f"struct<_r:string, _t:string, v:string, `is`:{_TEXT_TYPE}>"
_WORKSHEET_SCHEMA = (
    f"sheetData struct<row:array<struct<_r:int, c:array<{_CELL_TYPE}>>>>"
)
_WORKBOOK_SCHEMA = "sheets struct<sheet:array<struct<_name:string, _id:string>>>"
_RELATIONSHIPS_SCHEMA = "Relationship array<struct<_Id:string, _Target:string>>"
_SHARED_STRINGS_SCHEMA = f"si array<{_TEXT_TYPE}>"
_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "FAILFAST",
}


def read_excel_work_list(spark: SparkSession, root: str) -> DataFrame:
    """Read all sheets of the ``*input.xlsx`` files under ``root`` as the ``work_list`` table.

    ``row_id`` is a hash of the file path, sheet and row number. Raises ``WorkListError`` if no file
    matches, or if a sheet is missing the City, State or Data column.
    """
    workbook_paths = [
        f"{root}/{path}" for path in find_files(spark, root, "*", f"*{WORKBOOK_SUFFIX}")
    ]
    cells = _read_cells(
        spark, root, [files.escape_glob(path) for path in workbook_paths]
    )
    has_required_headers = " AND ".join(
        f"bool_or(row_no = 0 AND value <=> '{header}')"
        for header in _WORK_HEADERS.values()
    )
    sheets = (
        cells.groupBy(*_SHEET_KEY)
        .agg(F.expr(has_required_headers))
        .toDF("source_file", "country", "headed")
    )
    require_valid_headers(sheets, root, _WORK_HEADERS.values())
    rows = _rows(cells, _WORK_HEADERS).selectExpr(
        "xxhash64(file_path, sheet, row_no) AS row_id",
        "file_path AS source_file",
        "sheet AS country",
        "row_no",
        *_WORK_HEADERS,
    )
    return fill_null_cells(rows)


def read_excel_exports(spark: SparkSession, root: str) -> DataFrame:
    """Read the per-city ``.xlsx`` exports under ``root`` as the ``export_rows`` table."""
    return _rows(_read_cells(spark, root, [root]), HEADERS).drop("sheet")


def _unzip(content: Column | str) -> Column:
    def extract_xml_parts(zip_bytes: bytes) -> list[tuple[str, str]]:
        with ZipFile(io.BytesIO(zip_bytes)) as archive:
            names = [
                name
                for name in archive.namelist()
                if name.startswith("xl/") and name.endswith((".xml", ".rels"))
            ]
            return [(name, archive.read(name).decode("utf-8-sig")) for name in names]

    @F.arrow_udf("map<string,string>")
    def unzip_files(contents: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_xml_parts, contents.to_pylist()),
            pa.map_(pa.string(), pa.string()),
        )

    return unzip_files.asNondeterministic()(content)


def _read_cells(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Return one row per cell: ``file_path``, ``sheet``, ``row_no`` (0 for the header), ``letter`` and ``value``."""
    workbooks = spark.read.load(
        paths, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    # Skip the ~$... lock files that Excel creates next to open workbooks.
    workbooks = workbooks.filter(~F.col("_metadata.file_name").startswith("~$"))
    unzipped = workbooks.select(
        files.relative_file_path(spark, root).alias("file_path"),
        _unzip("content").alias("parts"),
    )
    parts = materialize(
        unzipped.selectExpr("file_path", "explode(parts) AS (part, xml)")
    )

    def parse_elements(part_pattern: str, schema: str, element_path: str) -> DataFrame:
        parsed = F.from_xml("xml", schema, _XML_OPTIONS)
        documents = parts.filter(F.col("part").like(part_pattern)).withColumn(
            "parsed", parsed
        )
        return documents.selectExpr(
            "file_path",
            "part",
            f"posexplode(parsed.{element_path}) AS (position, item)",
        )

    def build_text_expr(element: str) -> str:
        return f"concat_ws('', {element}.t, {element}.r.t)"

    sheets = parse_elements(
        "xl/workbook.xml", _WORKBOOK_SCHEMA, "sheets.sheet"
    ).selectExpr("file_path", "item._id AS id", "item._name AS sheet")
    relationships = parse_elements(
        "xl/_rels/workbook.xml.rels", _RELATIONSHIPS_SCHEMA, "Relationship"
    ).selectExpr(
        "file_path",
        "item._Id AS id",
        "regexp_replace(item._Target, '^(/xl/)?', 'xl/') AS part",
    )
    shared_strings = parse_elements(
        "xl/sharedStrings.xml", _SHARED_STRINGS_SCHEMA, "si"
    ).selectExpr(
        "file_path", "position AS string_no", f"{build_text_expr('item')} AS shared"
    )
    cells = parse_elements(
        "xl/worksheets/%.xml", _WORKSHEET_SCHEMA, "sheetData.row"
    ).selectExpr(
        "file_path", "part", "item._r - 1 AS row_no", "explode(item.c) AS cell"
    )
    return materialize(
        cells.withColumn("string_no", F.expr("if(cell._t = 's', int(cell.v), NULL)"))
        .join(shared_strings, ["file_path", "string_no"], "left")
        .join(sheets.join(relationships, ["file_path", "id"]), ["file_path", "part"])
        .selectExpr(
            *_SHEET_KEY,
            "row_no",
            "regexp_extract(cell._r, '^[A-Z]+', 0) AS letter",
            f"nullif(coalesce(shared, cell.v, {build_text_expr('cell.is')}), '') AS value",
        )
    )


def _rows(cells: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Pivot cells into one row per non-blank sheet row, with a column for each key in ``headers``."""
    header_cells = cells.filter("row_no = 0").selectExpr(
        *_SHEET_KEY, "letter", "value AS header"
    )
    data_cells = join_lookup(
        cells.filter("row_no > 0 AND value IS NOT NULL"),
        header_cells,
        [*_SHEET_KEY, "letter"],
    )
    agg_exprs = [
        f"max(value) FILTER (WHERE header = {sql_literal(header)}) AS {name}"
        for name, header in headers.items()
    ]
    return data_cells.groupBy(*_SHEET_KEY, "row_no").agg(*map(F.expr, agg_exprs))
