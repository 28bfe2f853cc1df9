"""Calendar keys read from local date text.

Publication dates carry their own UTC offset.  The reports use the year and
month as written, so the text is sliced, never parsed into a timestamp
(parsing would shift early-morning postings into the previous day in UTC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_year(c: Column) -> Column:
    """Integer year of the first four characters; null unless four digits."""
    head = F.substring(c, 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def month_key(c: Column) -> Column:
    """The first seven characters ('YYYY-MM'); shorter text stays whole."""
    return F.substring(c, 1, 7)


def year_of_month(m: Column) -> Column:
    """Year text of the date ``m + '-01'``; null if that is not a valid date."""
    day = F.try_to_date(F.concat(m, F.lit("-01")), "yyyy-MM-dd")
    return F.when(m.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.date_format(day, "yyyy"))
