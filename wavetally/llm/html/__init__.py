"""Extract the text of web pages as a browser would lay it out."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.llm.batches import map_values
from wavetally.llm.columns import text_or_empty, with_struct_fields
from wavetally.llm.html.layout import LayoutLimits, render
from wavetally.llm.html.tree import parse


def extract_text(
    pages: DataFrame, column: str = "html", limits: LayoutLimits = LayoutLimits()
) -> DataFrame:
    """Add each page's ``title`` (null if missing) and visible ``text``, without a shuffle.

    Block elements start new lines, and paragraphs and headings are surrounded by blank lines. List items get
    markers and indentation, table cells are padded into columns, and ``pre`` preserves whitespace.
    Navigation and footers are kept because they are visible. Scripts, comments, the content of closed
    ``details``, and anything hidden by attributes or CSS in a desktop viewport are dropped. Alignment is
    exact unless restricted by ``limits``.

    Malformed HTML is accepted: missing tags are inferred, unmatched tags are ignored, and input may be nested
    to any depth. Null or empty pages produce empty text, and duplicate rows each get the same result.
    Both output columns overwrite input columns of the same name, and empty input produces empty output.
    """
    return_type = pa.struct({"title": pa.string(), "text": pa.string()})
    return with_struct_fields(
        pages,
        map_values(
            F.make_valid_utf8(text_or_empty(column)),
            partial(_extract_title_and_text, limits),
            return_type,
        ),
    )


def _extract_title_and_text(limits: LayoutLimits, html: str) -> tuple[str | None, str]:
    page = parse(html)
    return page.title, render(page, limits)
