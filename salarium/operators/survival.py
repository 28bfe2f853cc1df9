"""How long offers stay unchanged, counting those that still stand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def change_curve(versions: DataFrame, until: datetime, matched: Column) -> DataFrame:
    """(day, at_risk, changes, unchanged) and the same over ``matched`` versions.

    ``versions`` has valid_from and valid_to, null while a version stands; it
    then counts up to ``until``.  ``unchanged`` is the
    share estimated to last longer than a day's age (Kaplan and Meier):
    versions leave the count when they are no longer observed, not as if they
    had changed.  Versions are counted by age first, so the running sums go
    over one row for each day.
    """
    seen = versions.select("valid_from", "valid_to", F.coalesce(matched, F.lit(False)).alias("_m"))
    micros = lambda c: F.unix_micros(c.cast("timestamp"))
    age = F.call_function("div", micros(F.coalesce("valid_to", F.lit(until))) - micros(F.col("valid_from")), F.lit(86_400_000_000)).cast("int")
    changed = F.col("valid_to").isNotNull()
    days = seen.groupBy(age.alias("day")).agg(
        F.count("*").alias("n"), F.count_if(changed).alias("changes"),
        F.count_if("_m").alias("prof_n"), F.count_if(changed & F.col("_m")).alias("prof_changes"),
    )
    longer, earlier = (Window.orderBy(o).rowsBetween(Window.unboundedPreceding, 0) for o in (F.desc("day"), F.asc("day")))
    at_risk = days.withColumns({"at_risk": F.sum("n").over(longer), "prof_at_risk": F.sum("prof_n").over(longer)})
    lasting = lambda c, n: F.product(F.when(F.col(n) > 0, 1 - F.col(c) / F.col(n)).otherwise(1.0)).over(earlier)
    return at_risk.withColumns(
        {"unchanged": lasting("changes", "at_risk"), "prof_unchanged": lasting("prof_changes", "prof_at_risk")}
    ).where("changes > 0").select("day", "at_risk", "changes", "unchanged", "prof_at_risk", "prof_changes", "prof_unchanged")
