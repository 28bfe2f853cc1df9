"""Salary bounds far from what their year and currency pay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions.dates import local_year
from salarium.operators.latest import LATEST_COLUMNS

#: A mistyped value lies more than this many spreads, and more than this factor, from the middle.
SPREADS, FACTOR = 5, 10


def mistyped_bounds(postings: DataFrame) -> DataFrame:
    """(vacancy_id, loaded_at, bound, value, ratio) of bounds that are probably mistyped.

    The middle of a year and currency is the median logarithm of its bounds,
    the spread the median distance from it; neither moves with a few wild
    values.  ``ratio`` is the value over the middle one.  Equal values are
    counted before any median is taken, so a hot group shrinks to its
    distinct values.
    """
    bound = lambda name: F.struct(F.lit(name).alias("bound"), F.col(name).alias("value"))
    values = (
        postings.select(*LATEST_COLUMNS).distinct()
        .select("vacancy_id", "loaded_at", "salary_currency", local_year(F.col("published_at")).alias("year"),
                F.explode(F.array(bound("salary_from"), bound("salary_to"))).alias("_b"))
        .select("vacancy_id", "loaded_at", "salary_currency", "year", "_b.*")
        .where("value > 0 AND NOT isnan(value) AND salary_currency IS NOT NULL AND year IS NOT NULL")
    )
    group = ["year", "salary_currency"]
    counted = values.groupBy(*group, "value").agg(F.count("*").alias("n"), F.ln("value").alias("x"))
    centres = counted.groupBy(*group).agg(F.percentile("x", F.lit(0.5), F.col("n")).alias("centre"))
    distance = F.abs(F.col("x") - F.col("centre"))
    limits = counted.join(centres, group).groupBy(*group).agg(
        F.max("centre").alias("centre"), F.percentile(distance, F.lit(0.5), F.col("n")).alias("spread")
    )
    off = F.abs(F.ln("value") - F.col("centre"))
    found = values.join(limits, group).where((off > F.col("spread") * SPREADS) & (off > F.ln(F.lit(FACTOR))))
    return found.select("vacancy_id", "loaded_at", "bound", "value", (F.col("value") / F.exp("centre")).alias("ratio"))
