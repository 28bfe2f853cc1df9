"""All six report series from one aggregate.

Postings are summed per year and city once; year, city and whole-table
statistics are grouping sets over that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.operators.year_stats import floored_mean


def per_year_and_city(rows: DataFrame, matched: Column) -> DataFrame:
    """Counts and salary sums per (year, area_name), overall and of matching
    rows; rows without a year are left out."""
    m = F.coalesce(matched, F.lit(False))
    return rows.where(F.col("year").isNotNull()).groupBy("year", "area_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("salary").alias("_sum"),
        F.count_if(m).alias("_prof_n"),
        F.sum(F.when(m, F.col("salary"))).alias("_prof_sum"),
    )


def statistics_bundle(rows: DataFrame, matched: Column) -> DataFrame:
    """(level, year, area_name, n, avg_salary, prof_n, prof_avg_salary).

    ``rows`` has year, area_name and salary.  Rows without a year are left
    out.  Level 'year' has per-year values with profession columns; level
    'city' has n and avg_salary per non-null city; level 'total' has the
    whole table.  Means are floor(sum of known salaries / rows).
    """
    return levels(per_year_and_city(rows, matched))


def levels(per_pair: DataFrame) -> DataFrame:
    """``statistics_bundle`` from ``per_year_and_city``."""
    agg = per_pair.groupingSets([["year"], ["area_name"], []], "year", "area_name").agg(
        F.grouping_id().alias("_gid"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.sum("_sum").alias("_sum"),
        F.coalesce(F.sum("_prof_n"), F.lit(0)).alias("_prof_n"),
        F.sum("_prof_sum").alias("_prof_sum"),
    )
    level = F.when(F.col("_gid") == 1, "year").when(F.col("_gid") == 2, "city").otherwise("total")
    is_city = F.col("_gid") == 2
    out = agg.where(~is_city | F.col("area_name").isNotNull()).select(
        level.alias("level"),
        F.col("year").cast("int").alias("year"),
        "area_name",
        "n",
        floored_mean(F.col("_sum"), F.col("n")).alias("avg_salary"),
        F.when(~is_city, F.col("_prof_n")).alias("prof_n"),
        F.when(~is_city, floored_mean(F.col("_prof_sum"), F.col("_prof_n"))).alias("prof_avg_salary"),
    )
    return out
