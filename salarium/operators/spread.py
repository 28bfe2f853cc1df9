"""Quartiles of salaries that are salaries themselves, never values between two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salarium.workspace import checkpointed

#: Bands for each factor of e; one holds salaries that differ by two percent at most.
BANDS = 50


def pay_band(salary: Column) -> Column:
    """Number of the band of a salary, never smaller for a larger salary.

    Salaries of at most a thousandth share the lowest band, those beyond 1e15
    and NaN, which sorts last, the highest.
    """
    return (
        F.when(salary.isNull() | (salary <= 1e-3), -BANDS * 10).when(salary > 1e15, BANDS * 100)
        .otherwise(F.floor(F.log(salary) * BANDS).cast("int"))
    )


def pay_spread(rows: DataFrame, matched: Column) -> DataFrame:
    """(level, year, area_name, n, q1, median, q3, prof_n, prof_median).

    ``rows`` has year, area_name and salary; those without a year or salary
    are left out.  The quartile p is the smallest salary that at least p * n
    salaries of the group do not exceed.

    Equal salaries are counted before anything is ordered.  Running counts go
    over the bands of a group first, whose number is bounded, and then over
    the distinct salaries of those bands alone that hold a quartile, so no
    task orders all salaries of a large group.
    """
    m = F.coalesce(matched, F.lit(False))
    counted = checkpointed(  # read for the bands and again for their salaries
        rows.where("year IS NOT NULL AND salary IS NOT NULL").groupBy("year", "area_name", "salary")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(m).alias("pn"))
    )
    levels = counted.groupingSets(
        [["year", "salary"], ["area_name", "salary"], ["salary"]], "year", "area_name", "salary"
    ).agg(F.grouping("year").alias("_no_year"), F.grouping("area_name").alias("_no_city"), F.sum("n").alias("n"), F.sum("pn").alias("pn"))
    level = F.when(F.col("_no_year") == 0, "year").when(F.col("_no_city") == 0, "city").otherwise("total")
    groups = levels.select(level.alias("level"), "year", "area_name", "salary", "n", "pn").where(
        "level <> 'city' OR area_name IS NOT NULL"
    )
    groups = groups.withColumn("band", pay_band(F.col("salary")))
    key = ["level", "year", "area_name"]
    group = Window.partitionBy(*key)
    upto = lambda window: window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bands = groups.groupBy(*key, "band").agg(F.sum("n").alias("n"), F.sum("pn").alias("pn")).select(
        *key, "band", "n", "pn",
        F.sum("n").over(upto(group.orderBy("band"))).alias("upto"), F.sum("pn").over(upto(group.orderBy("band"))).alias("prof_upto"),
        F.sum("n").over(group).alias("all"), F.sum("pn").over(group).alias("prof_all"),
    )
    holds = lambda n, end, total, k: (F.col(end) * 4 >= F.col(total) * k) & ((F.col(end) - F.col(n)) * 4 < F.col(total) * k)
    held = bands.where(
        holds("n", "upto", "all", 1) | holds("n", "upto", "all", 2) | holds("n", "upto", "all", 3) | holds("pn", "prof_upto", "prof_all", 2)
    ).select(
        *(F.col(c).alias(f"_{c}") for c in (*key, "band")), "all", "prof_all",
        (F.col("upto") - F.col("n")).alias("before"), (F.col("prof_upto") - F.col("pn")).alias("prof_before"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*key, "band")]
    within = upto(Window.partitionBy(*key, "band").orderBy("salary"))
    running = groups.join(held, same).select(
        *key, "salary", "all", "prof_all",
        (F.col("before") + F.sum("n").over(within)).alias("upto"), (F.col("prof_before") + F.sum("pn").over(within)).alias("prof_upto"),
    )
    quarter = lambda k: F.min(F.when(F.col("upto") * 4 >= F.col("all") * k, F.col("salary")))
    half = F.min(F.when((F.col("prof_all") > 0) & (F.col("prof_upto") * 2 >= F.col("prof_all")), F.col("salary")))
    return running.groupBy(*key).agg(
        F.max("all").alias("n"), quarter(1).alias("q1"), quarter(2).alias("median"), quarter(3).alias("q3"),
        F.max("prof_all").alias("prof_n"), half.alias("prof_median"),
    )
