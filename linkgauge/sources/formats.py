"""Parse a file into blocks of string rows. Runs on the executors, for content that Spark has no reader for."""

from __future__ import annotations

import csv
import io
import itertools
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

CELLS_TYPE = pa.list_(pa.string())
CSV_BLOCK_BYTES = 256 * 1024
WORKBOOK_BLOCK_ROWS = 10_000
# Workbook parts up to this size are parsed in one call, which avoids per-element Python overhead.
MAX_BUFFERED_PART_BYTES = 1024**2

# Exceptions the readers raise when a file is truncated, encrypted or does not match its extension.
CORRUPT_FILE_ERRORS = (
    ValueError,
    LookupError,
    OSError,
    EOFError,
    RuntimeError,
    csv.Error,
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
)

# IDs of the built-in spreadsheet number formats for dates and times.
DATE_FORMAT_IDS = frozenset([*range(14, 23), *range(45, 48)])
# Matches the literal parts of a custom number format: quoted text, bracketed options and escapes.
FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


class RowBlock(NamedTuple):
    """A batch of consecutive rows with their 1-based row numbers. Empty cells are null."""

    row_nos: np.ndarray
    rows: pa.ListArray


def read_blocks(name: str, source: pa.NativeFile) -> Iterator[RowBlock]:
    """Read a file as row blocks, selecting the reader by file extension."""
    readers = {".csv": csv_blocks, ".xlsx": workbook_blocks, ".parquet": parquet_blocks}
    extension = posixpath.splitext(name)[1].lower()
    if not source.size():
        raise ValueError("the file is empty")
    if extension not in readers:
        raise ValueError(
            f"{extension} files are not supported; save the file as .xlsx or .csv"
        )
    source.seek(0)
    return readers[extension](source)


def open_path(path: str) -> pa.NativeFile:
    """Open a Hadoop-style URI with Arrow's filesystem clients for local, HDFS and cloud storage."""
    scheme, authority, relative_path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?/(.*)", path, re.DOTALL
    ).groups()
    fs, root = FileSystem.from_uri(
        f"{re.sub('^s3.$', 's3', scheme)}://{authority or ''}/"
    )
    return fs.open_input_file(posixpath.join(root, relative_path))


def can_open(path: str) -> bool:
    try:
        open_path(path).close()
    except (OSError, ValueError):
        return False
    return True


def csv_blocks(source: pa.NativeFile) -> Iterator[RowBlock]:
    """Read a UTF-8 CSV file with an optional byte-order mark. Records may have any size and any number of fields."""
    csv.field_size_limit(2**31 - 1)
    text_stream = io.TextIOWrapper(source, "utf-8-sig", newline="")
    reader, n_rows = csv.reader(text_stream), 0

    def read_next_block() -> pa.ListArray:
        offsets_in_block = itertools.takewhile(
            (source.tell() + CSV_BLOCK_BYTES).__gt__, iter(source.tell, None)
        )
        return pa.array(
            [record for _, record in zip(offsets_in_block, reader, strict=False)],
            CELLS_TYPE,
        )

    try:
        while len(rows := read_next_block()):
            cells = pa.ListArray.from_arrays(rows.offsets, _null_if_empty(rows.values))
            yield RowBlock(np.arange(len(rows)) + n_rows + 1, cells)
            n_rows += len(rows)
    finally:
        # Detach so the wrapper does not close the source, which may be read again.
        text_stream.detach()
    if not n_rows:
        raise ValueError("the file is empty")


def parquet_blocks(source: pa.NativeFile) -> Iterator[RowBlock]:
    """Read a Parquet file as string rows, with the column names as a header in row 1."""
    parquet_file, n_rows = pq.ParquetFile(source), 1
    yield RowBlock(
        np.array([1]), pa.array([parquet_file.schema_arrow.names], CELLS_TYPE)
    )
    for batch in parquet_file.iter_batches(use_threads=False):
        rows = _columns_to_rows(
            [_null_if_empty(column.cast(pa.string())) for column in batch.columns]
        )
        yield RowBlock(np.arange(len(rows)) + n_rows + 1, rows)
        n_rows += len(rows)


def workbook_blocks(source: pa.NativeFile) -> Iterator[RowBlock]:
    for rows in itertools.batched(_iter_workbook_rows(source), WORKBOOK_BLOCK_ROWS):
        row_nos, cells = zip(*rows, strict=True)
        yield RowBlock(np.array(row_nos), pa.array(cells, CELLS_TYPE))


def _columns_to_rows(columns: Sequence[pa.Array]) -> pa.ListArray:
    """Transpose string columns into one list of cells per row."""
    indices = (
        np.arange(len(columns) * len(columns[0])).reshape(len(columns), -1).T.ravel()
    )
    offsets = np.arange(len(columns[0]) + 1, dtype=np.int32) * len(columns)
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(columns).take(indices))


def _null_if_empty(cells: pa.Array) -> pa.Array:
    return pc.if_else(pc.equal(cells, ""), None, cells)


def _iter_workbook_rows(
    source: pa.NativeFile,
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the row number and cells of each row of the first sheet in workbook order."""
    with zipfile.ZipFile(source) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        ns = workbook.tag.removesuffix("workbook")
        parts = _read_workbook_parts(archive)
        sheet = workbook.findall(f"{ns}sheets/{ns}sheet")[0]
        sheet_part = parts[
            [value for key, value in sheet.items() if key.endswith("}id")][0]
        ]
        shared_strings = [
            _extract_text(item, ns)
            for item in _iter_xml_elements(
                archive, parts.get("sharedStrings"), f"{ns}si"
            )
        ]
        date_styles = _read_date_styles(archive, parts.get("styles"), ns)
        is_date1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in workbook.iter(f"{ns}workbookPr")
        )

        row_no = 0
        for row in _iter_xml_elements(archive, sheet_part, f"{ns}row"):
            row_no = int(row.get("r", row_no + 1))
            cells: dict[int, str | None] = {}
            column_no = 0
            for cell in row.findall(f"{ns}c"):
                column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
                cell_type, value = cell.get("t", "n"), cell.findtext(f"{ns}v")
                if cell_type == "inlineStr":
                    value = "".join(
                        [_extract_text(item, ns) for item in cell.findall(f"{ns}is")]
                    )
                elif value and cell_type == "s":
                    value = shared_strings[int(value)]
                elif value and cell_type == "n" and cell.get("s", "0") in date_styles:
                    value = _format_serial_date(value, is_date1904)
                cells[column_no] = value or None
            yield row_no, [
                cells.get(number) for number in range(1, max(cells, default=0) + 1)
            ]


def _read_workbook_parts(archive: zipfile.ZipFile) -> dict[str, str]:
    """Return the paths of the workbook parts in the archive, keyed by both relationship ID and relationship type."""
    parts = {}
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        if part in archive.namelist():
            parts[relationship.attrib["Id"]] = parts[
                posixpath.basename(relationship.attrib["Type"])
            ] = part
    return parts


def _iter_xml_elements(
    archive: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[ElementTree.Element]:
    if part and archive.getinfo(part).file_size <= MAX_BUFFERED_PART_BYTES:
        with archive.open(part) as source:
            yield from ElementTree.parse(source).iter(tag)
    elif part:
        with archive.open(part) as source:
            for _, element in ElementTree.iterparse(source):
                if element.tag == tag:
                    yield element
                    element.clear()


def _extract_text(item: ElementTree.Element, ns: str) -> str:
    """Concatenate an element's plain text and rich text runs, excluding phonetic guides."""
    return "".join(
        [run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))]
    )


def _read_date_styles(archive: zipfile.ZipFile, part: str | None, ns: str) -> set[str]:
    if not part:
        return set()
    styles = ElementTree.fromstring(archive.read(part))
    is_date_format = dict.fromkeys(DATE_FORMAT_IDS, True)
    for custom_format in styles.findall(f"{ns}numFmts/{ns}numFmt"):
        codes = FORMAT_LITERAL_PATTERN.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            code in codes for code in "ymdhs"
        )
    cell_formats = styles.findall(f"{ns}cellXfs/{ns}xf")
    return {
        str(index)
        for index, style in enumerate(cell_formats)
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _format_serial_date(serial: str, is_date1904: bool) -> str:
    """Format an Excel serial date as a timestamp rounded to the second. Invalid values are returned unchanged."""
    try:
        days = float(serial)
        # The 1900 date system wrongly treats 1900 as a leap year, which shifts dates before 29 February by one day.
        epoch = (
            datetime(1904, 1, 1)
            if is_date1904
            else datetime(1899, 12, 31 if 1 <= days < 60 else 30)
        )
        return (epoch + timedelta(seconds=(days * 86_400 + 0.5) // 1)).isoformat(" ")
    except (ValueError, OverflowError):
        return serial


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if number > 16_384:
        raise ValueError(f"cell {address} lies beyond the last column of a sheet")
    return number
