"""Read a folder of roster export files (CSV or XLSX) into one all-text table.

Files are listed by Spark's ``binaryFile`` source and decoded on executors
with ``mapInPandas``, one file at a time, so a folder of many exports reads
in parallel and no file passes through the driver. Tasks read a file as a
stream and pass its rows on in batches, so it may be of any size. XLSX is decoded with the
standard library (``zipfile`` and ``xml.etree``).
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from typing import BinaryIO
from urllib.parse import unquote
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rosterflow.schemas import EXPORT_COLUMNS

# Decoding runs in Python workers: ship this module's code with each task,
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

XLSX_MAGIC = b"PK\x03\x04"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = {"r": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
# Day 0 of a workbook, and of one that counts from 1904.
_EPOCHS = {False: date(1899, 12, 30), True: date(1904, 1, 1)}
# A batch of rows ends at so many rows or characters.
BATCH_ROWS, BATCH_CHARS = 10_000, 16 << 20


class ExportReadError(ValueError):
    """Raised when an export file cannot be decoded; names the file."""


def header_key(text: str) -> str:
    """Header text to its column name: trimmed, lower case, snake case.

    'Birth Date (1 Jan 1990)' becomes 'birth_date_1_jan_1990'.
    """
    return re.sub(r"[^0-9a-z]+", "_", text.strip().lower()).strip("_")


def _rows_to_records(rows: Iterator[tuple[int, list[str | None]]], columns: Sequence[str]
                     ) -> Iterator[tuple[int, list[str | None]]]:
    """Map (row_number, cells) with a header row to records in ``columns`` order."""
    index: dict[str, int] | None = None
    for row_number, cells in rows:
        if index is None:
            index = {}
            for i, h in enumerate(cells):
                if h is not None:
                    index[header_key(h)] = i  # a repeated header: the last column wins
            continue
        values = [v if v != "" else None for v in cells]
        if all(v is None for v in values):
            continue
        out = []
        for c in columns:
            i = index.get(c)
            out.append(values[i] if i is not None and i < len(values) else None)
        yield row_number, out


def _stream(content: bytes | BinaryIO) -> BinaryIO:
    return io.BytesIO(content) if isinstance(content, bytes) else content


def csv_rows(content: bytes | BinaryIO) -> Iterator[tuple[int, list[str | None]]]:
    """CSV records numbered from 1 (the header); quoted line breaks stay in the cell."""
    csv.field_size_limit(sys.maxsize)  # a cell may be as long as its file
    text = io.TextIOWrapper(_stream(content), encoding="utf-8-sig", newline="")
    yield from enumerate(csv.reader(text), start=1)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el: ET.Element) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles that display dates or times."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for nf in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code)) and "general" not in code
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _number_text(v: str, epoch: date | None) -> str:
    """A number as text; with the workbook's ``epoch`` its date, whatever the time of day, or a time alone."""
    x = float(v)
    if epoch is not None:
        if 0 <= x < 1:
            return str(timedelta(seconds=round(x * 86400)))
        return (epoch + timedelta(days=int(x // 1))).isoformat()
    if x.is_integer() and "e" not in v.lower():
        return str(int(x))
    return v


def _elements(file: BinaryIO, tag: str) -> Iterator[ET.Element]:
    """Each element of this name in a file, forgotten once the next is asked for."""
    above: list[ET.Element] = []
    for event, el in ET.iterparse(file, ("start", "end")):
        if event == "start":
            above.append(el)
            continue
        above.pop()
        if el.tag == f"{{{_NS['m']}}}{tag}":
            yield el
            above[-1].clear()


def xlsx_rows(content: bytes | BinaryIO, sheet: str | None = None) -> tuple[str, Iterator[tuple[int, list[str | None]]]]:
    """(sheet name, numbered rows) of the named or active worksheet.

    Formulas give their cached values; numbers in date styles become ISO
    dates without their time of day; whole numbers have no fraction. Rows and
    cells that don't say where they stand follow the ones before.
    """
    z = zipfile.ZipFile(_stream(content))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = [(s.get("name"), s.get(f"{{{_REL_NS}}}id")) for s in wb.iterfind("m:sheets/m:sheet", _NS)]
    if not sheets:
        raise ValueError("workbook has no sheets")
    if sheet is None:
        view = wb.find("m:bookViews/m:workbookView", _NS)
        active = int(view.get("activeTab", "0")) if view is not None else 0
        name, rid = sheets[min(active, len(sheets) - 1)]
    else:
        match = [s for s in sheets if s[0] == sheet]
        if not match:
            raise ValueError(f"no sheet named {sheet!r}")
        name, rid = match[0]
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iterfind("r:Relationship", _PKG_REL_NS) if r.get("Id") == rid)
    part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    try:
        shared = [_text_of(si) for si in _elements(z.open("xl/sharedStrings.xml"), "si")]
    except KeyError:
        shared = []
    date_styles = _date_styles(z)
    settings = wb.find("m:workbookPr", _NS)
    epoch = _EPOCHS[settings is not None and settings.get("date1904") in ("1", "true")]
    data = z.open(part)

    def rows() -> Iterator[tuple[int, list[str | None]]]:
        number = 0
        for el in _elements(data, "row"):
            number = int(el.get("r", number + 1))
            cells: dict[int, str] = {}
            at = -1
            for c in el.iterfind("m:c", _NS):
                at = _col_index(c.get("r")) if c.get("r") else at + 1
                t = c.get("t", "n")
                v = c.find("m:v", _NS)
                if t == "inlineStr":
                    is_ = c.find("m:is", _NS)
                    val = _text_of(is_) if is_ is not None else None
                elif v is None or v.text is None:
                    val = None
                elif t == "s":
                    val = shared[int(v.text)]
                elif t == "b":
                    val = "TRUE" if v.text.strip() == "1" else "FALSE"
                elif t in ("str", "e"):
                    val = v.text
                else:
                    val = _number_text(v.text, epoch if int(c.get("s", "0")) in date_styles else None)
                if val is not None:
                    cells[at] = val
            width = max(cells) + 1 if cells else 0
            yield number, [cells.get(i, "") for i in range(width)]

    return name, rows()


def _batches(records: Iterator[tuple[int, list[str | None]]]) -> Iterator[list[tuple[int, list[str | None]]]]:
    held, size = [], 0
    for record in records:
        held.append(record)
        size += sum(len(v) for v in record[1] if v is not None)
        if len(held) >= BATCH_ROWS or size >= BATCH_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def decode_export(path: str, content: bytes | BinaryIO, sheet: str | None,
                  columns: Sequence[str] = EXPORT_COLUMNS) -> Iterator[pd.DataFrame]:
    """Decode one export file into batches of rows of (source_file, sheet, row_number, columns...)."""
    name = unquote(path.rstrip("/").rsplit("/", 1)[-1])
    try:
        file = io.BufferedReader(_stream(content), 1 << 20)
        if file.peek(4)[:4] == XLSX_MAGIC:
            sheet_name, rows = xlsx_rows(file, sheet)
        else:
            sheet_name, rows = sheet, csv_rows(file)
        for records in _batches(_rows_to_records(rows, columns)):
            frame = pd.DataFrame([r for _, r in records], columns=list(columns), dtype=object)
            frame.insert(0, "row_number", pd.Series([n for n, _ in records], dtype="int64"))
            frame.insert(0, "sheet", sheet_name)
            frame.insert(0, "source_file", name)
            yield frame
    except Exception as err:
        raise ExportReadError(f"cannot read export file {name}: {err}") from err


def store_of(path: str):
    """The file system that holds a path, and the path there; fails for stores that only Spark reads."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    scheme, rest = path.split(":", 1) if re.match(r"[a-zA-Z][\w+.-]*:/", path) else ("file", path)
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    host, _, below = rest.lstrip("/").partition("/") if rest.startswith("//") else ("", "", rest.lstrip("/"))
    store, root = FileSystem.from_uri(f"{scheme}://{host}/")
    return store, posixpath.join(root, below)


def export_schema(columns: Sequence[str] = EXPORT_COLUMNS) -> T.StructType:
    return T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("sheet", T.StringType()),
         T.StructField("row_number", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in columns])


def read_exports(spark: SparkSession, path: str, sheet: str | None = None,
                 columns: Sequence[str] = EXPORT_COLUMNS, pattern: str | None = None) -> DataFrame:
    """Read every CSV or XLSX export below ``path``.

    The format is detected from the file's first bytes. For XLSX ``sheet``
    names the worksheet (default: the active one); for CSV it is the label
    reported in the ``sheet`` column. Header names are trimmed and reduced
    to snake case; a repeated header's last column wins; unknown headers
    are ignored and missing ones read as NULL. Empty cells are NULL and
    rows whose cells are all empty are dropped. An unreadable file fails
    the job with its name. Where Arrow has no access to the store, Spark hands
    over each file as one value, which can't exceed 2 GiB.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(path)
    cols = list(columns)
    try:
        for row in files.select("path").limit(1).collect():
            store_of(row["path"])
        streamed = True
    except Exception:
        streamed = False

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not streamed:
                for p, content in zip(batch["path"], batch["content"]):
                    yield from decode_export(p, bytes(content), sheet, cols)
                continue
            for p in batch["path"]:
                store, place = store_of(p)
                with store.open_input_file(place) as file:
                    yield from decode_export(p, file, sheet, cols)

    return files.select("path", *[] if streamed else ["content"]).mapInPandas(decode, export_schema(cols))
