"""Report text for shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_comma(share: Column) -> Column:
    """share x 100 with two decimals (half up), a decimal comma and '%'.

    0.4581 gives '45,81%'.
    """
    return F.concat(F.translate(F.format_string("%.2f", share * 100), ".", ","), F.lit("%"))


def percent_text(share: Column) -> Column:
    """round(share x 100, 2) as its shortest decimal text, then '%'.

    The shortest text of a value rounded to two decimals is its two-decimal
    text without a trailing zero, keeping at least one decimal digit:
    0.07 gives '7.0%', 0.4581 gives '45.81%'.
    """
    fixed = F.format_string("%.2f", F.round(share * 100, 2))
    return F.concat(F.regexp_replace(fixed, r"(\.[0-9])0$", "$1"), F.lit("%"))
