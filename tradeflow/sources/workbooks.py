"""Decoding landed spreadsheet workbooks (Office Open XML ``.xlsx``) into sheet rows.

Files are read with Spark's ``binaryFile`` source and decoded inside
``mapInArrow``, one file at a time, with ``zipfile`` and ``xml.etree`` from
the standard library.  A workbook cannot be split, so the parallelism is the
number of files; ``binaryFile`` packs files into partitions by size, which
also bounds the bytes one Arrow batch carries.

Sheets are chosen by name (``importing_markets`` holds exports,
``supplying_markets`` imports) and columns by header: a header is matched
after lower-casing and turning every run of non-alphanumerics into ``_``, so
``Exported value in 2017`` and ``exported_value_in_2017`` are one column.
Value headers without a year (``Exported value, total``) and unrelated
columns are ignored.
"""

from __future__ import annotations

import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal, InvalidOperation
from itertools import islice
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from tradeflow.sources.sheets import EXPORT, IMPORT, VALUE_PREFIX, SheetSpec, year_bits

# Sheet name -> layout, as the trade-statistics workbooks name their sheets.
SHEETS = {"importing_markets": EXPORT, "supplying_markets": IMPORT}

DECODED = pa.schema(
    [
        ("source_file", pa.string()),
        ("flow", pa.string()),
        ("sheet_row", pa.int32()),
        ("reporter", pa.string()),
        ("partner", pa.string()),
        ("product_code", pa.string()),
        ("product", pa.string()),
        ("values", pa.map_(pa.int32(), pa.decimal128(20, 2))),
        ("unread", pa.map_(pa.string(), pa.string())),
        ("error", pa.string()),
    ]
)
CODE_DIGITS = 6
ROWS_AT_ONCE = 5_000
LAST_ROW = 1 << 20
LARGEST = 10**18
"""Numbers from here on don't fit a trade value."""

UNREADABLE = (
    zipfile.BadZipFile, zlib.error, struct.error, ET.ParseError,
    EOFError, OSError, LookupError, ValueError, RuntimeError,
)
"""What damaged, encrypted or oddly packed files raise."""

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_DC_TITLE = "{http://purl.org/dc/elements/1.1/}title"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def header_key(text: str) -> str:
    """Header normalised for matching: lower case, non-alphanumeric runs as ``_``."""
    return re.sub(r"[^0-9a-z]+", "_", text.strip().lower()).strip("_")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """All text of an inline or shared string item, rich-text runs included."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def _sheet_paths(z: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> part name inside the package."""
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG}Relationship")}
    out = {}
    for sheet in book.iter(f"{_MAIN}sheet"):
        target = targets.get(sheet.get(f"{_REL}id"), "")
        target = target.lstrip("/")
        out[sheet.get("name")] = target if target.startswith("xl/") else f"xl/{target}"
    return out


def _title(z: zipfile.ZipFile) -> str | None:
    if "docProps/core.xml" not in z.namelist():
        return None
    node = ET.fromstring(z.read("docProps/core.xml")).find(_DC_TITLE)
    return node.text if node is not None else None


class Number(str):
    """The text of a cell that holds a number."""


class Unreadable(str):
    """What a cell holds that has no text, such as a reference to a missing string."""


def _rows(z: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: text}) for every row of a sheet; omitted cells are absent."""
    number = 0
    with z.open(part) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag != f"{_MAIN}row":
                continue
            cells, place = {}, -1
            for c in el.iter(f"{_MAIN}c"):
                # Cells without a reference follow the one before them.
                ref = _CELL_REF.match(c.get("r", ""))
                place = _column_index(ref.group(1)) if ref else place + 1
                kind = c.get("t")
                if kind == "inlineStr":
                    is_node = c.find(f"{_MAIN}is")
                    value = _text(is_node) if is_node is not None else None
                else:
                    v = c.find(f"{_MAIN}v")
                    value = v.text if v is not None else None
                    if value is not None and kind == "s":
                        known = value.isascii() and value.isdigit() and int(value) < len(strings)
                        value = strings[int(value)] if known else Unreadable(f"missing string {value}")
                    elif value is not None and kind in ("b", "e"):
                        value = Unreadable(value if kind == "e" else bool(int(value)))
                if value is not None:
                    cells[place] = Number(value) if kind in (None, "n") else value
            number = int(el.get("r", number + 1))
            if not 0 < number <= LAST_ROW:
                raise ValueError(f"row number {number}")
            yield number, cells
            el.clear()


def _decimal(text: str | None) -> Decimal | None:
    """The number in a cell, rounded to cents; a ValueError for anything else but a blank cell."""
    if text is None or text.strip() == "":
        return None
    try:
        number = Decimal(text.strip()).quantize(Decimal("0.01"))
        if abs(number) < LARGEST:
            return number
    except InvalidOperation:  # also raised by comparing with NaN
        pass
    raise ValueError(text)


def decode_workbook(content: bytes, sheets: dict[str, SheetSpec] = SHEETS) -> Iterator[dict]:
    """The sheet rows of one workbook's trade sheets; rows without any cell are skipped.

    Product codes written as numbers get their leading zeros back.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(z)
    reporter = _title(z)
    for name, part in _sheet_paths(z).items():
        spec = sheets.get(name)
        if spec is None or part not in z.namelist():
            continue
        names = {header_key(spec.partner_column): "partner", "product_code": "product_code", "product_description": "product"}
        value_header = re.compile(re.escape(header_key(spec.value_marker)) + r"_in_([0-9]{4})")
        columns: dict[int, str | int] = {}
        for row_no, cells in _rows(z, part, strings):
            if not columns:
                for place, text in cells.items():
                    year = value_header.fullmatch(header_key(text))
                    field = int(year[1]) if year else names.get(header_key(text))
                    if field is not None:
                        columns[place] = field
                continue
            if not cells:
                continue
            row = {"flow": spec.flow, "sheet_row": row_no, "reporter": reporter}
            values, unread = {}, {}
            for place, field in columns.items():
                cell = cells.get(place)
                if isinstance(field, int):
                    try:
                        values[field] = _decimal(cell)
                    except ValueError:
                        values[field], unread[str(field)] = None, str(cell)
                elif isinstance(cell, Unreadable):
                    unread[field] = str(cell)
                else:
                    row[field] = cell
            if isinstance(row.get("product_code"), Number):
                row["product_code"] = row["product_code"].split(".")[0].zfill(CODE_DIGITS)
            yield row | {"values": values, "unread": unread}


def decode_workbooks(
    files: DataFrame, sheets: dict[str, SheetSpec] = SHEETS, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode workbooks, given as ``path`` and ``content``, into one row per sheet row.

    ``values`` maps each year that the sheet has a column for to the cell, NULL if
    blank.  Cells that can't be read are NULL too, and ``unread`` has what they hold,
    by year or column: text in place of a number, a number too large for a trade
    value, or a reference to a missing string.  A file that can't be opened or read to
    its end gives a row with only ``source_file`` and ``error``, after those read.
    ``keep`` names columns of ``files`` that each row of a file gets as well.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (path, content) in enumerate(zip(batch.column("path"), batch.column("content"))):
                rows = _decoded_or_error(content.as_py(), sheets)
                while some := list(islice(rows, ROWS_AT_ONCE)):
                    some = pa.RecordBatch.from_pylist([{"source_file": path.as_py(), **row} for row in some], DECODED)
                    same = [pa.repeat(batch.column(name)[i], len(some)) for name in keep]
                    yield pa.RecordBatch.from_arrays([*some.columns, *same], [*DECODED.names, *keep])

    schema = T.StructType([*from_arrow_schema(DECODED), *(files.schema[name] for name in keep)])
    return files.select("path", "content", *keep).mapInArrow(decode, schema)


def _decoded_or_error(content: bytes, sheets: dict[str, SheetSpec]) -> Iterator[dict]:
    try:
        yield from decode_workbook(content, sheets)
    except UNREADABLE as problem:
        yield {"error": f"{type(problem).__name__}: {problem}"}


def read_workbooks(spark: SparkSession, root: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every workbook under ``root`` (recursively), with paths relative to it."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    prefix = _bare(root).rstrip("/") + "/"
    bare = F.regexp_replace("path", "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return files.withColumn("path", bare.substr(len(prefix) + 1, 1 << 20))


def landed_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheet rows of the workbooks landed as file contents, as :func:`decode_workbooks` gives them."""
    landed = spark.read.parquet(f"{data_dir}/raw_workbooks.parquet")
    files = landed.where("file_path is not null").select(
        F.col("file_path").alias("path"), "content", F.col("reporter").alias("listed"), "published_at"
    )
    rows = decode_workbooks(files, keep=["listed", "published_at"])
    return rows.withColumn("reporter", F.coalesce("reporter", "listed")).drop("listed")


def decode_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the workbooks landed as file contents into one row per sheet row and year."""
    return landed_workbooks(spark, data_dir).select(
        "flow", "source_file", "sheet_row", "reporter", "partner", "product_code", "product",
        F.explode_outer("values").alias("year", "value"), "unread", "published_at", "error",
    )


def wide_rows(decoded: DataFrame) -> DataFrame:
    """Decoded sheet rows in the layout of :mod:`tradeflow.sources.sheets`, with the years that any row has."""
    decoded = decoded.where("error is null")
    years = sorted(row[0] for row in decoded.select(F.explode(F.map_keys("values"))).distinct().collect())
    held = F.lit(0).cast("long")
    for year in years:
        held = held.bitwiseOR(F.when(F.map_contains_key("values", year), year_bits([year])).otherwise(0))
    return decoded.select(
        "flow", "source_file", "sheet_row", "reporter", "partner", "product_code", "product", "published_at",
        held.alias("held"), *[F.col("values")[year].alias(f"{VALUE_PREFIX}{year}") for year in years],
    )


def _bare(path: str) -> str:
    """A path without its scheme and authority (``file:///a/b`` -> ``/a/b``)."""
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", path)
