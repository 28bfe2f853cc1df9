"""Text cleaning of raw export cells, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag is the shortest '<...>' that holds no line feed.
_TAG = r"<[^>\n]*>"
# Unicode white space plus the four separator controls 0x1C-0x1F, which
# the report treats as white space too (Java's \s leaves them out).
_WHITE_RUN = r"(?U)[\s\x1c-\x1f]+"


def strip_tags(c: Column) -> Column:
    """Delete every tag left to right; entities and text between tags stay."""
    return F.regexp_replace(c, _TAG, "")


def clean_lines(c: Column) -> Column:
    """Tag-free text split on LF or CRLF, each line trimmed and space-collapsed.

    Empty lines are kept; null stays null.
    """
    pieces = F.split(strip_tags(c), r"\r?\n", -1)
    return F.transform(pieces, lambda x: F.trim(F.regexp_replace(x, _WHITE_RUN, " ")))


def clean_cell(c: Column) -> Column:
    """``clean_lines`` joined back with LF, so a cell stays a string."""
    return F.array_join(clean_lines(c), "\n")


def trim_white(c: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(c, rf"^{_WHITE_RUN}|{_WHITE_RUN}$", "")


def single_spaced(c: Column) -> Column:
    """Text without outer white space, inner runs of it made one space."""
    return F.regexp_replace(trim_white(c), _WHITE_RUN, " ")
