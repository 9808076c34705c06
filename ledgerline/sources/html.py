"""Extract the rows of one HTML table from stored pages, inside Spark tasks.

Pages are cut into tags and text by one regular expression in a
``mapInArrow`` step: each task parses its own pages, one at a time and only
up to the end of the table, and nothing passes through the driver.
End tags of cells and rows may be omitted, as HTML allows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# elements without content or end tag
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}

_SPACE = re.compile(r"\s+")

RECORD_SCHEMA = (
    "page_id bigint, url string, title string, prize_codes string, prize_order string, "
    "row_position int"
)
_FIELDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("title", pa.string()),
                     ("prize_codes", pa.string()), ("prize_order", pa.string()),
                     ("row_position", pa.int32())])
RECORDS = 10_000  # records that a task hands over at once


class _TableEnd(Exception):
    """The wanted table is complete; the rest of the page does not matter."""


# a comment, a declaration, a tag with its attributes, or text; possessive, so it never goes back
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>"""
    r"""|([^<]++|<)""", re.DOTALL)
_ID = re.compile(r"""(?:^|[\s"'/])id\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# elements whose content is text up to their end tag
_RAW = {tag: re.compile(f"</{tag}[\\s/>]", re.IGNORECASE) for tag in ("script", "style", "textarea", "title")}


class _TableRows:
    """Collects, for the table with a given id, each row's cells.

    A cell keeps its direct text nodes and its full text (``br`` counts as
    white space).  A new row or cell closes an open one.
    """

    def __init__(self, table_id: str):
        self.table_id = table_id
        self.depth = 0  # nesting depth of tables inside the target table
        self.inside = False
        self.rows: list[list[dict]] = []
        self.row: list[dict] | None = None
        self.cell: dict | None = None
        self.cell_depth = 0  # element depth inside the current cell

    def read(self, html: str) -> None:
        """Go through the page as far as the end of the table."""
        at = 0
        while token := _TOKEN.match(html, at):
            end, tag, attributes, text = token.groups()
            at = token.end()
            if text is not None:
                if self.cell is not None:
                    self._text(unescape(text))
            elif tag is not None:
                tag = tag.lower()
                if end:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
                    if tag in _RAW:
                        close = _RAW[tag].search(html, at)
                        raw, at = html[at:close.start() if close else None], close.start() if close else len(html)
                        if self.cell is not None:
                            self._text(raw)
        if self.inside:
            self._close_row()

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append(self.cell)
        self.cell = None
        self.cell_depth = 0

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def _start(self, tag, attributes):
        if tag == "table":
            if self.inside:
                self.depth += 1
            elif (found := _ID.search(attributes)) and unescape("".join(found.groups(""))) == self.table_id:
                self.inside = True
            return
        if not self.inside:
            return
        if self.depth:
            if self.cell is not None and tag not in ("b", "em", "i", "span", "strong", "a"):
                self.cell["text"].append(" ")
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = {"tag": tag, "direct": [], "text": []}
        elif self.cell is not None:
            if tag == "br":
                self.cell["text"].append(" ")
            elif tag not in _VOID:
                self.cell_depth += 1

    def _end(self, tag):
        if not self.inside:
            return
        if tag == "table":
            if self.depth:
                self.depth -= 1
            else:
                self._close_row()
                raise _TableEnd
            return
        if self.depth:
            return
        if tag == "tr":
            self._close_row()
        elif tag in ("td", "th"):
            self._close_cell()
        elif self.cell is not None and tag not in _VOID and self.cell_depth:
            self.cell_depth -= 1

    def _text(self, data):
        self.cell["text"].append(data)
        if self.cell_depth == 0 and not self.depth:
            self.cell["direct"].append(data)


def table_records(html: str, table_id: str, keep_empty: bool = False
                  ) -> list[tuple[str, str, str | None, int]]:
    """(title, codes, order, position) for each data row of the table.

    Data rows are rows with ``td`` cells, numbered from 1.  The title is the
    first direct text node of the first cell; codes are the second cell's
    whole text with white space collapsed; order is the third cell's text.
    Rows with an empty title or empty codes are skipped unless ``keep_empty`` is set.
    """
    if table_id not in html and "&" not in html:  # the id may be written with references
        return []
    parser = _TableRows(table_id)
    try:
        parser.read(html)
    except _TableEnd:
        pass
    out = []
    position = 0
    for row in parser.rows:
        if not any(c["tag"] == "td" for c in row):
            continue
        position += 1
        cells = row
        title = cells[0]["direct"][0].strip() if cells and cells[0]["direct"] else ""
        codes = _SPACE.sub(" ", "".join(cells[1]["text"])).strip() if len(cells) > 1 else ""
        order = "".join(cells[2]["text"]).strip() if len(cells) > 2 else ""
        if keep_empty or (title and codes):
            out.append((title, codes, order or None, position))
    return out


def extract_table_records(pages: DataFrame, table_id: str, keep_empty: bool = False) -> DataFrame:
    """One record per data row of table ``table_id`` in each page (see ``table_records``).

    ``pages`` needs columns page_id, url and html.  Pages without the table
    give no rows.
    """

    def records(batch: pa.RecordBatch) -> Iterator[tuple]:
        for page_id, url, html in zip(*batch.columns, strict=True):
            for record in table_records(html.as_py() or "", table_id, keep_empty):
                yield (page_id.as_py(), url.as_py(), *record)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = records(batch)
            while rows := list(islice(found, RECORDS)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _FIELDS, strict=True)],
                    schema=_FIELDS)

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(parse, RECORD_SCHEMA)
