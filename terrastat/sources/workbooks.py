"""Readers of XLSX workbooks: the named or first sheet, first row as header, cells as text.

Workbooks are read with Spark's binary file source (one row per file, so the
work spreads by workbook) and decoded on the executors with the standard
library: the package is a ZIP of XML parts; the sheet XML is streamed with
``iterparse`` and emitted in chunks of rows, so a task holds one chunk next to
the compressed file (the format allows about a million rows a sheet). Shared strings,
inline strings, numbers and booleans are read as the text stored in the cell.

Columns are picked by their exact headers, or by the words of headers whose wording drifts
from one workbook to the next; then every workbook is matched by itself.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from terrastat.functions import text
from terrastat.sources import headers

# Executors need not have this package installed: the Python functions of this
# module, and those that match headers, travel with each task by value.
for module in (sys.modules[__name__], headers, text):
    cloudpickle.register_pickle_by_value(module)

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
CHUNK_ROWS = 20_000
_CELL_REF = re.compile(r"([A-Z]+)")


def column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as 'C7'."""
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def shared_strings(zf: zipfile.ZipFile) -> list[str]:
    """The shared string table (concatenated runs per item), empty when absent."""
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, el in ET.iterparse(fh):
            if el.tag == f"{MAIN}si":
                out.append("".join(t.text or "" for t in el.iter(f"{MAIN}t")))
                el.clear()
    return out


def sheet_part(zf: zipfile.ZipFile, sheet: str | None) -> str:
    """Part name of the sheet called ``sheet``, or of the first sheet."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = wb.find(f"{MAIN}sheets").findall(f"{MAIN}sheet")
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        raise KeyError(f"no sheet named {sheet!r}")
    rid = chosen.get(f"{REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall(f"{PKG_REL}Relationship") if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))


def cell_text(cell: ET.Element, strings: list[str]) -> str | None:
    """The text of one cell: shared or inline string, or the stored value."""
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(f"{MAIN}is")
        return None if node is None else "".join(t.text or "" for t in node.iter(f"{MAIN}t"))
    value = cell.find(f"{MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return strings[int(value.text)]
    return value.text


def sheet_rows(content: bytes, sheet: str | None) -> Iterator[list[str | None]]:
    """Rows of a sheet as lists of cell texts, in sheet order, gaps as None."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = shared_strings(zf)
        with zf.open(sheet_part(zf, sheet)) as fh:
            for _, el in ET.iterparse(fh):
                if el.tag != f"{MAIN}row":
                    continue
                row: list[str | None] = []
                for cell in el.findall(f"{MAIN}c"):
                    ref = cell.get("r")
                    idx = column_index(ref) if ref else len(row)
                    row.extend([None] * (idx - len(row)))
                    row.append(cell_text(cell, strings))
                el.clear()
                yield row


def header_places(header: Sequence[str | None], columns: Sequence[str | headers.Words]) -> list[int | None]:
    """The position of each column in a workbook's header, None where it is absent."""
    if any(isinstance(c, headers.Words) for c in columns):
        return list(headers.match_words(header, columns).values())
    where = {name: i for i, name in enumerate(header) if name is not None}
    return [where.get(c) for c in columns]


def workbook_decoder(columns: Sequence[str | headers.Words], sheet: str | None):
    """A mapInPandas function from (path, content) rows to text rows of ``columns``."""
    names = ["file", *column_names(columns)]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(content, sheet)
                header = next(rows, None)
                if header is None:
                    continue
                places = header_places(header, columns)
                chunk = []
                for r in rows:
                    chunk.append([path] + [r[i] if i is not None and i < len(r) else None for i in places])
                    if len(chunk) >= CHUNK_ROWS:
                        yield pd.DataFrame(chunk, columns=names)
                        chunk = []
                if chunk:
                    yield pd.DataFrame(chunk, columns=names)

    return decode


def column_names(columns: Sequence[str | headers.Words]) -> list[str]:
    return [c if isinstance(c, str) else c.name for c in columns]


def workbook_rows(books: DataFrame, columns: Sequence[str | headers.Words], sheet: str | None = None) -> DataFrame:
    """Rows of the named (or first) sheet of every workbook in ``books`` (``path``, ``content``).

    The first row is the header; ``columns`` picks headers by name or by ``Words``. A column
    that a sheet lacks is null, or an error if it is required. Every cell is text; ``file``
    names the workbook.
    """
    schema = "file string, " + ", ".join(f"`{c}` string" for c in column_names(columns))
    return books.select("path", "content").mapInPandas(workbook_decoder(columns, sheet), schema)


def workbooks_below(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of every ``.xlsx`` below a folder."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]")
            .option("recursiveFileLookup", "true").load(path).select("path", "content"))


def scan_workbooks(spark: SparkSession, path: str, columns: Sequence[str | headers.Words],
                   sheet: str | None = None) -> DataFrame:
    """``workbook_rows`` of every ``.xlsx`` below ``path``."""
    return workbook_rows(workbooks_below(spark, path), columns, sheet)
