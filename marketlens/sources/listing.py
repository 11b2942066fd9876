"""Stored pages of the constituent list -> table rows.

Each page is parsed independently inside a ``mapInPandas`` task with the
standard-library HTML parser, so the work spreads over the page table.  Only
the first ``<table>`` of a page counts; its first row names the columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_ROWS_SCHEMA = "page_id bigint, row_no int, cells map<string,string>"


class _FirstTable(HTMLParser):
    """Collects the cell texts of the first top-level ``<table>``.

    Cells are ``th`` or ``td``; their text includes nested links and
    footnote markers.  Missing end tags are tolerated: a new cell or row
    closes the open one.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str]] = []
        self.found = False
        self.done = False
        self._depth = 0
        self._row: list[str] | None = None
        self._cell: list[str] | None = None

    def _close_cell(self) -> None:
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell).strip())
        self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
        self._row = None

    def handle_starttag(self, tag: str, attrs) -> None:
        if self.done:
            return
        if tag == "table":
            self._depth += 1
            self.found = True
            return
        if self._depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
            self._cell = []

    def handle_endtag(self, tag: str) -> None:
        if self.done:
            return
        if tag == "table":
            if self._depth == 1:
                self._close_row()
                self.done = True
            self._depth = max(0, self._depth - 1)
            return
        if self._depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data: str) -> None:
        if not self.done and self._depth >= 1 and self._cell is not None:
            self._cell.append(data)


def first_table_rows(html: str | None) -> list[list[str]] | None:
    """Rows of cell texts of the first table, or None when there is none."""
    if not html:
        return None
    parser = _FirstTable()
    parser.feed(html)
    parser.close()
    if not parser.found:
        return None
    if not parser.done:
        parser._close_row()
    return parser.rows


def _rows_as_maps(rows: list[list[str]]) -> list[dict[str, str]]:
    if not rows:
        return []
    header = rows[0]
    out = []
    for cells in rows[1:]:
        record: dict[str, str] = {}
        for name, value in zip(header, cells):
            record.setdefault(name, value)
        out.append(record)
    return out


def _parser(keep: list[str]):
    """Batch function for ``mapInPandas``: parses each page and repeats the
    ``keep`` columns of the page on each of its rows.  Every page that holds a
    table also yields a marker row with ``row_no`` 0 and an empty map, so that
    callers can tell "no table" from "a table without data rows"."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            picks, numbers, maps = [], [], []
            for position, html in enumerate(batch["html"]):
                rows = first_table_rows(html)
                if rows is None:
                    continue
                picks.append(position)
                numbers.append(0)
                maps.append({})
                for number, record in enumerate(_rows_as_maps(rows), start=1):
                    picks.append(position)
                    numbers.append(number)
                    maps.append(record)
            out = batch.iloc[picks][["page_id", *keep]].reset_index(drop=True)
            out["row_no"] = pd.Series(numbers, dtype="int32")
            out["cells"] = pd.Series(maps, dtype="object")
            yield out

    return parse


def parse_pages(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of every page's first table, header marker rows (``row_no`` 0)
    included, with the ``keep`` columns of the page carried along."""
    fields = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    schema = ", ".join(
        ["page_id bigint"] + [f"{c} {fields[c]}" for c in keep] + ["row_no int", "cells map<string,string>"]
    )
    return pages.select("page_id", *keep, "html").mapInPandas(_parser(list(keep)), schema)


def html_table_rows(pages: DataFrame) -> DataFrame:
    """One row per data row of each page's first table.

    Columns ``page_id``, ``row_no`` (1 for the first row after the header, in
    document order) and ``cells``, a map from header text to cell text.
    Pages without a table give no rows.
    """
    return parse_pages(pages).where(F.col("row_no") > 0)


def normalize_header(c) -> F.Column:
    """Lower-case a header and turn spaces into underscores; hyphens stay."""
    return F.regexp_replace(F.lower(c), " ", "_")
