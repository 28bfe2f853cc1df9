"""The three profession-matching rules of the reports.

A null title never matches under any rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _as_column(x: Column | str) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def match_contains(name: Column, term: Column | str) -> Column:
    """Literal, case-sensitive substring test."""
    return F.coalesce(F.instr(name, _as_column(term)) > 0, F.lit(False))


def match_regex(name: Column, pattern: Column | str) -> Column:
    """Lower-cased title searched for the lower-cased (Java) regular expression.

    There is no word boundary: 'it' matches 'Security'.
    """
    return regex_on_lowered(F.lower(name), pattern)


def regex_on_lowered(lowered_name: Column, pattern: Column | str) -> Column:
    """``match_regex`` for a title that is already lower-cased, so that many
    patterns can be tried against one lower-casing per row."""
    return F.coalesce(F.rlike(lowered_name, F.lower(_as_column(pattern))), F.lit(False))


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z only; Cyrillic and other letters keep their case."""
    return F.translate(c, _UPPER, _LOWER)


def suffix_like_pattern(term: Column | str) -> Column:
    """LIKE pattern '%' + ASCII-lowered term, with backslash made literal.

    '%' and '_' in the term stay wildcards, as in a database LIKE without
    an escape character.
    """
    escaped = F.replace(ascii_lower(_as_column(term)), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), escaped)


def match_suffix(name: Column, term: Column | str) -> Column:
    """Title, ASCII-lowered, is LIKE '%' + the ASCII-lowered term."""
    return suffix_on_folded(ascii_lower(name), term)


def suffix_on_folded(folded_name: Column, term: Column | str) -> Column:
    """``match_suffix`` for a title already passed through ``ascii_lower``."""
    return F.coalesce(F.like(folded_name, suffix_like_pattern(term)), F.lit(False))


def region_key(c: Column | str) -> Column:
    """A city or region name as it is compared: lower-cased, surrounding
    spaces removed."""
    return F.lower(F.trim(_as_column(c)))


def in_region(area_name: Column, region: Column | str) -> Column:
    """True when the posting's city is the region, whatever the case of
    either; a null city or region never matches."""
    return F.coalesce(region_key(area_name) == region_key(region), F.lit(False))
