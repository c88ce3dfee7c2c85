"""Read one worksheet from each ``.xlsx`` workbook, using its first row as the header."""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from functools import partial, reduce
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnull, posexplode_outer, when, zeroifnull
from pyspark.sql.types import IntegralType, StringType, StructField

from millrace.functions.parsing import parse_as, parse_decimal
from millrace.operators.frames import Schema, as_schema, compute_once
from millrace.sources.archives import CORRUPT_ARCHIVE_ERRORS
from millrace.sources.contents import FileContents, get_cell
from millrace.sources.files import apply_arrow_udf, record_read_error

_SHEET_TYPE = "array<struct<sheet_row:int,fields:array<string>,kinds:array<string>>>"
# Maps Office Open XML cell types to value kinds; booleans and errors fall back to "other".
_CELL_TYPE_MAPPING = {"s": "text", "str": "text", "inlineStr": "text", "n": "number"}


def read_workbooks(files: DataFrame, sheet: int | str = 0) -> FileContents:
    """Read a worksheet from each workbook, selected by name or 0-based index.

    Each record includes its ``sheet_row`` and its cell types in ``kinds``. Empty rows are skipped.
    """
    sheet_rows = col("_sheet")
    parsed_files = compute_once(
        files,
        "_sheet",
        apply_arrow_udf(partial(_read_sheet, sheet=sheet), _SHEET_TYPE, "file_bytes"),
    )
    read_error = when(isnull("file_bytes"), "missing").when(
        sheet_rows.isNull(), "damaged"
    )
    rows = (
        record_read_error(parsed_files, read_error)
        .withColumn("header", get(sheet_rows, 0)["fields"])
        .select("*", posexplode_outer(sheet_rows).alias("record_no", "_row"))
        .select("*", "_row.*")
        .withColumn("record_no", zeroifnull("record_no"))
    )
    return FileContents(rows.drop("file_bytes", "_sheet", "_row"))


def parse_sheet_columns(records: DataFrame, schema: Schema) -> DataFrame:
    """Return ``source_file``, ``sheet_row`` and the schema's columns, matched by header name.

    String columns accept text cells, integer columns accept whole numbers, and other numeric
    columns accept any number. Cells of any other type become null.
    """
    fields = as_schema(schema)

    def get_raw_value(field: StructField) -> Column:
        expected_kind = "text" if isinstance(field.dataType, StringType) else "number"
        return when(
            get_cell(field.name, (), "kinds") == expected_kind, get_cell(field.name, ())
        ).alias(field.name)

    def parse_value(field: StructField) -> Column:
        if not isinstance(field.dataType, IntegralType):
            return parse_as(field.name, field.dataType)
        decimal_value = parse_decimal(field.name, 38, 18)
        return when(decimal_value % 1 == 0, decimal_value.try_cast(field.dataType))

    raw_df = records.select(
        col("file_path").alias("source_file"), "sheet_row", *map(get_raw_value, fields)
    )
    return raw_df.withColumns({field.name: parse_value(field) for field in fields})


def _read_sheet(content: bytes, sheet: int | str) -> list[tuple] | None:
    """Return the sheet's rows, header first, with cells aligned to the header columns."""
    rows, columns = [], None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for row_no, cells in _iter_rows(*_open_sheet(archive, sheet)):
                columns = columns or sorted(cells)
                fields, kinds = zip(
                    *[cells.get(column, (None, None)) for column in columns]
                )
                rows.append((row_no, fields, kinds))
    except (*CORRUPT_ARCHIVE_ERRORS, LookupError, ElementTree.ParseError):
        return None
    return rows


def _open_sheet(
    archive: zipfile.ZipFile, sheet: int | str
) -> tuple[Iterator[Element], list[str]]:
    def iter_elements(target: str, tag: str) -> Iterator[Element]:
        """Stream an XML part's elements with the given tag, without loading the whole tree."""
        with archive.open(
            posixpath.normpath(posixpath.join("xl", target)).lstrip("/")
        ) as part:
            for _, element in ElementTree.iterparse(part):
                if element.tag.rpartition("}")[2] == tag:
                    yield element
                    element.clear()

    relationships = iter_elements("_rels/workbook.xml.rels", "Relationship")
    rels_by_id = {rel.attrib["Id"]: dict(rel.attrib) for rel in relationships}
    sheet_paths = {
        entry.get("name"): rels_by_id[value]["Target"]
        for entry in iter_elements("workbook.xml", "sheet")
        for attribute, value in entry.items()
        if attribute.endswith("}id")
        and rels_by_id[value]["Type"].endswith("/worksheet")
    }
    shared_strings = [
        _extract_text(item)
        for rel in rels_by_id.values()
        if rel["Type"].endswith("/sharedStrings")
        for item in iter_elements(rel["Target"], "si")
    ]
    target = (
        sheet_paths[sheet] if isinstance(sheet, str) else [*sheet_paths.values()][sheet]
    )
    return iter_elements(target, "row"), shared_strings


def _iter_rows(
    sheet: Iterator[Element], shared_strings: list[str]
) -> Iterator[tuple[int, dict]]:
    row_no = 0
    for row in sheet:
        row_no = int(row.get("r", row_no + 1))
        column = 0
        cells = {}
        for cell in row.iterfind("{*}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            if (value := _cell_value(cell, shared_strings)) is not None:
                cells[column] = (
                    value,
                    _CELL_TYPE_MAPPING.get(cell.get("t", "n"), "other"),
                )
        if cells:
            yield row_no, cells


def _column_number(cell_ref: str) -> int:
    """Return a cell reference's 1-based column number (28 for ``AB7``), or 0 if it is empty."""
    letters = cell_ref.rstrip("0123456789").upper()
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)


def _cell_value(cell: Element, shared_strings: list[str]) -> str | None:
    if (inline_string := cell.find("{*}is")) is not None:
        return _extract_text(inline_string)
    if not (raw_value := cell.findtext("{*}v")):
        return None
    if cell.get("t") == "b":
        return "true" if raw_value == "1" else "false"
    return shared_strings[int(raw_value)] if cell.get("t") == "s" else raw_value


def _extract_text(element: Element) -> str:
    return "".join(
        run.text or "" for run in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )
