"""Labels, snippets and printable cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from engagekit.config import (CELL_KEEP_CHARS, CELL_MAX_CHARS, MISSING_CELL,
                              SHORT_ID_CHARS, SNIPPET_CHARS)

# Python's str.strip() removes Unicode white space; Spark's trim() only spaces.
_EDGE_SPACE = r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$"


def short_id(c: Column, n: int = SHORT_ID_CHARS) -> Column:
    """The first ``n`` characters of an id."""
    return F.substring(c, 1, n)


def strip_edges(c: Column) -> Column:
    """Remove white space from both ends, tabs and Unicode spaces included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def ellipsis(c: Column, limit: int, keep: int) -> Column:
    """Text longer than ``limit`` code points becomes its first ``keep`` plus '...'."""
    return F.when(F.char_length(c) > limit, F.concat(F.substring(c, 1, keep), F.lit("..."))).otherwise(c)


def snippet(content: Column, limit: int = SNIPPET_CHARS) -> Column:
    """Post snippet: at most ``limit`` characters, then '...' when cut."""
    return ellipsis(content, limit, limit)


def latin1_only(c: Column) -> Column:
    """Replace every character outside Latin-1 with '?'."""
    return F.regexp_replace(c, r"[^\x{00}-\x{FF}]", "?")


def whole_number_cell(c: Column) -> Column:
    """A count as text with comma thousands separators; null is 'N/A'."""
    return F.when(c.isNull(), F.lit(MISSING_CELL)).otherwise(
        F.format_number(c.cast("long"), 0))


def number_cell(c: Column) -> Column:
    """A number as text with comma thousands separators; null is 'N/A'.

    Whole numbers have no decimals and all others exactly two, rounded from the double's exact value
    with ties to even.
    """
    c = c.cast("double")
    return F.when(c.isNull(), F.lit(MISSING_CELL)).when(c == F.floor(c), F.format_number(c, 0)).otherwise(F.format_number(c, 2))


def percent_cell(c: Column) -> Column:
    """An already rounded percentage with one decimal and '%'; null is 'N/A'.

    The value is rounded half to even before formatting, so printing it with
    one decimal never rounds a second time.
    """
    return F.when(c.isNull(), F.lit(MISSING_CELL)).otherwise(
        F.concat(F.format_string("%.1f", c.cast("double")), F.lit("%")))


def printable_cell(c: Column) -> Column:
    """Cell text for the executive summary: Latin-1 only, then shortened."""
    return ellipsis(latin1_only(c), CELL_MAX_CHARS, CELL_KEEP_CHARS)
