"""Tests for the Excel readers, using workbooks built from raw XML parts."""

from zipfile import ZipFile

import pytest
from pyspark.sql.types import StructType

from clinicatlas.schemas import TABLE_SCHEMAS
from clinicatlas.sources.spreadsheets import read_excel_exports, read_excel_work_list
from clinicatlas.sources.workbooks import WorkListError
from tests.helpers import collect_sorted_tuples

PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
XML_NAMESPACES = (
    'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)
SHARED_STRINGS = [
    "<t>City</t>",
    "<t/>",
    '<t xml:space="preserve"> Zoë &amp; Co\t</t>',
    '<r><t xml:space="preserve">not </t></r><r><rPr><b/></rPr><t>found</t></r><phoneticPr fontId="1"/>',
]


def cell(cell_ref: str, value: str | int | float | None) -> str:
    """Build cell XML for an inline string (str), shared string index (int), number (float) or empty cell (None)."""
    if isinstance(value, str):
        return f'<c r="{cell_ref}" t="inlineStr"><is><t>{value}</t></is></c>'
    type_attr = ' t="s"' if isinstance(value, int) else ""
    return (
        f'<c r="{cell_ref}" s="1"/>'
        if value is None
        else f'<c r="{cell_ref}"{type_attr}><v>{value}</v></c>'
    )


def row_xml(row_no: int, values: list) -> str:
    cells = "".join(
        cell(f"{letter}{row_no}", value) for letter, value in zip("ABCD", values)
    )
    return f'<row r="{row_no}">{cells}</row>'


def write_workbook(path, sheets: dict[str, list[list]]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    sheet_entries = relationships = ""
    with ZipFile(path, "w") as archive:
        for sheet_no, (name, rows) in enumerate(sheets.items(), 1):
            sheet_entries += (
                f'<sheet name="{name}" sheetId="{sheet_no + 5}" r:id="rId{sheet_no}"/>'
            )
            relationships += f'<Relationship Id="rId{sheet_no}" Target="{"/xl/" * (sheet_no % 2)}worksheets/s{sheet_no}.xml"/>'
            sheet_data = "".join(
                row_xml(row_no, row) for row_no, row in enumerate(rows, 1)
            )
            sheet_xml = f'<worksheet {XML_NAMESPACES}><dimension ref="A1"/><sheetData>{sheet_data}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/s{sheet_no}.xml", PROLOG + sheet_xml)
        archive.writestr(
            "xl/workbook.xml",
            f"{PROLOG}<workbook {XML_NAMESPACES}><sheets>{sheet_entries}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"{PROLOG}<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f"{PROLOG}<sst {XML_NAMESPACES}><si>{'</si><si>'.join(SHARED_STRINGS)}</si></sst>",
        )


def test_work_list_columns_are_resolved_by_header(spark, tmp_path):
    sheets = {
        "Land": [[0, "State", "Data"], [2, "NA", 3], [None, 1], ["Oak", 7.5]],
        "Isle &amp; Co": [
            ["Data", "Note", "State", "City"],
            ["added", "x", "ST", "Elm"],
        ],
    }
    write_workbook(tmp_path / "team b" / "x_input.xlsx", sheets)
    write_workbook(tmp_path / "backup.xlsx", sheets)
    (tmp_path / "~$input.xlsx").write_text("a lock file")
    df = read_excel_work_list(spark, str(tmp_path))
    assert (
        df.schema.simpleString()
        == StructType.fromDDL(TABLE_SCHEMAS["work_list"]).simpleString()
    )
    assert collect_sorted_tuples(df.drop("row_id")) == [
        ("team b/x_input.xlsx", "Isle & Co", 1, "Elm", "ST", "added"),
        ("team b/x_input.xlsx", "Land", 1, " Zoë & Co\t", "NA", "not found"),
        ("team b/x_input.xlsx", "Land", 3, "Oak", "7.5", ""),
    ]


def test_missing_workbook_or_column_raises_work_list_error(spark, tmp_path):
    with pytest.raises(WorkListError, match="No workbook"):
        read_excel_work_list(spark, str(tmp_path))
    write_workbook(
        tmp_path / "input.xlsx", {"Land": [["City", "State"], ["Data", "ST"]]}
    )
    with pytest.raises(WorkListError, match="input.xlsx/Land"):
        read_excel_work_list(spark, str(tmp_path))


def test_reads_exports_with_export_rows_schema(spark, tmp_path):
    file_name = "town_ST_20260122_093016.xlsx"
    write_workbook(
        tmp_path / file_name,
        {"Sheet1": [["State", "Name", "Social Media"], ["ST", "Oak", "{'a': 'b'}"]]},
    )
    df = read_excel_exports(spark, str(tmp_path))
    assert (
        df.schema.simpleString()
        == StructType.fromDDL(TABLE_SCHEMAS["export_rows"]).simpleString()
    )
    assert collect_sorted_tuples(
        df, "file_path", "row_no", "name", "phone", "social_media"
    ) == [(file_name, 1, "Oak", None, "{'a': 'b'}")]
