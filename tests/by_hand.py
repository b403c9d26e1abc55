"""Pure-Python reference implementations of the cell parsers and file readers, used to verify the Spark versions."""

import csv
import io
import re
import unicodedata
import zipfile
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom

from tillhouse.sources.specs import SOURCES, Source

WHITESPACE_CHARS = "\t\n\v\f\r \x85\xa0     　" + "".join(
    map(chr, range(0x2000, 0x200B))
)
DATE_FORMATS = [
    *("%d/%m/%Y", "%d-%m-%Y", "%d.%m.%Y", "%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y"),
    *(
        "%d/%m/%Y %H:%M:%S",
        "%d-%m-%Y %H:%M:%S",
        "%Y-%m-%d %H:%M:%S",
        "%d/%m/%Y %H:%M",
        "%Y%m%d",
    ),
]
FILE_DATE_FORMATS = {
    "D/M/Y": "%d/%m/%Y",
    "D-M-Y": "%d-%m-%Y",
    "Y-M-D": "%Y-%m-%d",
    "M/D/Y": "%m/%d/%Y",
    "YYYYMMDD": "%Y%m%d",
    "D/M/Y h:m:s": "%d/%m/%Y %H:%M:%S",
}


def clean_cell(cell: str | None) -> str | None:
    text = "".join(
        c
        for c in (cell or "").strip(WHITESPACE_CHARS)
        if unicodedata.category(c) != "Cc"
    )
    text = re.sub(f"[{WHITESPACE_CHARS}]+", " ", text.upper())
    return None if text in ("", "NAN", "NONE", "NULL", "NA", "N/A", "#N/A") else text


def to_title_case(text: str | None) -> str | None:
    return text and "".join(
        c.lower() if prev.isalpha() else c for prev, c in zip(" " + text, text)
    )


def number(cell: str | None) -> Decimal | None:
    text = (cell or "").strip(WHITESPACE_CHARS)
    if (
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        and Decimal(text).copy_abs() < 10**12
    ):
        return Decimal(text)
    return None


def parse_int(cell: str | None, default: int = 0) -> int:
    return default if number(cell) is None else int(number(cell))


def parse_money(cell: str | None) -> Decimal:
    return (number(cell) or Decimal(0)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_datetime_with_format(text: str, fmt: str) -> datetime | None:
    digits = "[0-9]{2}" if fmt == "%Y%m%d" else "[0-9]{1,2}"
    pattern = re.sub(
        "%(.)",
        lambda m: f"(?P<{m[1]}>{'[0-9]{4}' if m[1] == 'Y' else digits})",
        fmt.replace(".", "[.]"),
    )
    if not (match := re.fullmatch(pattern, text)):
        return None
    try:
        return datetime(*(int(match.groupdict().get(part, 0)) for part in "YmdHMS"))
    except ValueError:
        return None


def time_in(cell: str | None, formats: list[str] = DATE_FORMATS) -> datetime | None:
    candidates = (
        parse_datetime_with_format((cell or "").strip(WHITESPACE_CHARS), fmt)
        for fmt in formats
    )
    return next(
        (
            timestamp
            for timestamp in candidates
            if timestamp and 1990 <= timestamp.year <= 2030
        ),
        None,
    )


class NumericCell(str):
    """The raw text of a numeric Excel cell."""


@dataclass
class ParsedFile:
    path: str
    status: str
    tenant_id: str | None = None
    source: Source | None = None
    encoding: str | None = None
    delimiter: str | None = None
    sheet_name: str | None = None
    headers: list[str] = field(default_factory=list)
    columns: list[str | None] = field(default_factory=list)
    records: list[dict[str, str | None]] = field(default_factory=list)

    def date_format(self) -> str:
        cells = (record[self.source.event_date] for record in self.records)
        texts = {
            cell.strip(WHITESPACE_CHARS)
            for cell in cells
            if cell and not isinstance(cell, NumericCell)
        } - {""}
        matching_formats = (
            name
            for name, fmt in FILE_DATE_FORMATS.items()
            if all(parse_datetime_with_format(text, fmt) for text in texts)
        )
        return next(matching_formats, "mixed") if texts else "none"

    def event_times(self) -> list[datetime | None]:
        fmt = FILE_DATE_FORMATS.get(self.date_format())

        def parse_event_time(cell: str | None) -> datetime | None:
            if not isinstance(cell, NumericCell):
                return time_in(cell, [fmt] if fmt else DATE_FORMATS)
            timestamp = datetime(1899, 12, 30) + timedelta(
                seconds=round(min(float(cell), 1e5) * 86400)
            )
            return timestamp if 1990 <= timestamp.year <= 2030 else None

        return [
            parse_event_time(record[self.source.event_date]) for record in self.records
        ]


def read_file(path: str, content: bytes) -> ParsedFile:
    *folders, name = path.split("/")
    source = next(
        (
            s
            for s in SOURCES
            if name.startswith(f"{s.name}_") and len(folders) == (not s.shared)
        ),
        None,
    )
    if source is None or "." not in name or folders and folders[0][:1] in ("", "."):
        return ParsedFile(path, "IGNORED")
    file = ParsedFile(path, "UNSUPPORTED", folders[0] if folders else "SHARED", source)
    extension = name.rpartition(".")[2].lower()
    if extension in ("csv", "xlsx"):
        file.status = _read_records(
            file,
            (_read_csv_rows if extension == "csv" else _read_sheet_rows)(file, content),
        )
    return file


def _read_records(file: ParsedFile, rows: list[list[str | None]] | None) -> str:
    if rows is None:
        return "UNREADABLE"
    valid_rows = [
        row for row in rows[1:] if file.delimiter is None or len(row) <= len(rows[0])
    ]
    if len(valid_rows) < len(rows) - 1 and not file.source.shared:
        return "UNREADABLE"
    if not valid_rows:
        return "EMPTY"
    column_by_header = {
        header.lower(): column.name
        for column in file.source.fields
        for header in column.headers
    }
    file.headers = [(cell or "").strip(WHITESPACE_CHARS) for cell in rows[0]]
    file.columns = [column_by_header.get(header.lower()) for header in file.headers]
    if any(column and file.columns.count(column) > 1 for column in file.columns):
        return "DUPLICATE_COLUMN"
    if not set(file.source.required_columns) <= set(file.columns):
        return "MISSING_COLUMN"
    for row in valid_rows:
        cells = dict(zip(file.columns, row))
        file.records.append(
            {
                c.name: (
                    (cells.get(c.name) or None) if c.name in file.columns else c.default
                )
                for c in file.source.fields
            }
        )
    return "OK"


def _read_csv_rows(file: ParsedFile, content: bytes) -> list[list[str]] | None:
    try:
        text, file.encoding = content.decode("utf-8-sig"), "utf-8"
    except UnicodeDecodeError:
        text, file.encoding = content.decode("latin-1"), "latin-1"

    def parse_rows(delimiter: str) -> list[list[str]]:
        return [
            row
            for row in csv.reader(
                io.StringIO(f"{text}\nEND", newline=""), delimiter=delimiter
            )
            if row
        ]

    file.delimiter = next(
        (d for d in ",;\t|" if file.source.shared and len(parse_rows(d)[0]) > 1), ","
    )
    *rows, sentinel_row = parse_rows(file.delimiter)
    return rows if sentinel_row == ["END"] else None


def _read_sheet_rows(file: ParsedFile, content: bytes) -> list[list[str | None]] | None:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    sheet_rel_ids = {
        sheet.getAttribute("name"): sheet.getAttribute("r:id")
        for sheet in find_elements("xl/workbook.xml", "sheet")
    }
    if not sheet_rel_ids:
        return None
    sheet_name = file.sheet_name = next(
        name for name in (*file.source.sheets, *sheet_rel_ids) if name in sheet_rel_ids
    )
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    part = next(
        rel.getAttribute("Target")
        for rel in rels
        if rel.getAttribute("Id") == sheet_rel_ids[sheet_name]
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = []
    for row in find_elements(f"xl/{part}", "row"):
        cells = {}
        for cell in row.getElementsByTagName("c"):
            cell_type = cell.getAttribute("t")
            raw = get_text(cell, "v")
            value = (
                shared_strings[int(raw)]
                if cell_type == "s"
                else get_text(cell, "t") if cell_type else NumericCell(raw)
            )
            if value:
                cells[ord(cell.getAttribute("r")[0]) - ord("A")] = value
        if cells:
            rows.append([cells.get(position) for position in range(max(cells) + 1)])
    return rows
