"""Statistics per publication year, under each profile's rules.

Every report is one grouped aggregate with conditional sums, so the rows
are read once and Spark combines partial sums before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from salarium.functions.money import floor_div
from salarium.settings import FIRST_YEAR, LAST_YEAR


def floored_mean(total: Column, n: Column) -> Column:
    """floor(total / n) with an absent total read as 0; 0 when n is 0."""
    return F.when(n > 0, floor_div(F.coalesce(total, F.lit(0)), n)).otherwise(F.lit(0).cast("long"))


def count_by_year(rows: DataFrame) -> DataFrame:
    """(year, n): rows per year; rows without a year left out."""
    return rows.where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("n"))


def year_report(rows: DataFrame, matched: Column) -> DataFrame:
    """(year, avg_salary, prof_avg_salary, vacancies, prof_vacancies).

    ``avg_salary`` is floor(sum of known salaries / rows), so null salaries
    count as 0; the prof columns do the same over ``matched`` rows and are 0
    where none match.  Rows without a year are left out.
    """
    m = F.coalesce(matched, F.lit(False))
    agg = (
        rows.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("vacancies"),
            F.sum("salary").alias("_sum"),
            F.count_if(m).alias("prof_vacancies"),
            F.sum(F.when(m, F.col("salary"))).alias("_prof_sum"),
        )
    )
    return agg.select(
        "year",
        floored_mean(F.col("_sum"), F.col("vacancies")).alias("avg_salary"),
        floored_mean(F.col("_prof_sum"), F.col("prof_vacancies")).alias("prof_avg_salary"),
        "vacancies",
        "prof_vacancies",
    )


def salary_by_year(rows: DataFrame) -> DataFrame:
    """(year, avg_salary): floor(sum of known salaries / rows of the year)."""
    agg = (
        rows.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.sum("salary").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )
    return agg.select("year", floored_mean(F.col("_sum"), F.col("_n")).alias("avg_salary"))


def profession_by_year(rows: DataFrame, matched: Column) -> DataFrame:
    """(year, avg_salary, n) over matching rows; years without a match absent."""
    agg = (
        rows.where(F.col("year").isNotNull() & F.coalesce(matched, F.lit(False)))
        .groupBy("year")
        .agg(F.sum("salary").alias("_sum"), F.count(F.lit(1)).alias("n"))
    )
    return agg.select("year", floored_mean(F.col("_sum"), F.col("n")).alias("avg_salary"), "n")


def profession_or_zeros(rows: DataFrame, matched: Column) -> DataFrame:
    """(year, avg_salary, n) of matching rows per year; if nothing matches at
    all, every year present gets 0 and 0."""
    m = F.coalesce(matched, F.lit(False))
    per_year = (
        rows.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count_if(m).alias("n"), F.sum(F.when(m, F.col("salary"))).alias("_sum"))
    )
    # The window runs over one row per calendar year, not over the postings.
    totalled = per_year.withColumn("_total", F.sum("n").over(Window.partitionBy()))
    kept = totalled.where((F.col("n") > 0) | (F.col("_total") == 0))
    return kept.select("year", floored_mean(F.col("_sum"), F.col("n")).alias("avg_salary"), "n")


def matched_total(rows: DataFrame, matched: Column) -> DataFrame:
    """One row (n): the number of matching rows."""
    return rows.agg(F.count_if(F.coalesce(matched, F.lit(False))).alias("n"))


def rounded_year_stats(rows: DataFrame, year_col: str = "year") -> DataFrame:
    """(year, mean, count) of the database path.

    mean is the average of non-null salaries rounded half away from zero
    (null if none, as double); count is the number of non-null salaries.
    """
    return (
        rows.where(F.col(year_col).isNotNull())
        .groupBy(year_col)
        .agg(F.round(F.avg("salary")).alias("mean"), F.count("salary").alias("count"))
    )


def fill_years(
    spark: SparkSession, stats: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Adds (year, 0, 0) for each year of first..last without a row.

    Existing rows, including years outside the range and null means, stay.
    """
    zero = F.lit(0).cast("long")
    spine = spark.range(first, last + 1).select(
        F.col("id").cast("int").alias("year"), zero.alias("mean"), zero.alias("count"), F.lit(False).alias("_found")
    )
    # Both have one row a year; a year's own row wins over that of the spine.
    both = stats.select("year", "mean", "count", F.lit(True).alias("_found")).unionByName(spine)
    won = both.groupBy("year").agg(F.max_by(F.struct("mean", "count"), "_found").alias("_row"))
    return won.select("year", "_row.mean", "_row.count")


def sort_by_year(stats: DataFrame) -> DataFrame:
    """Year statistics with ``rank``, the position in ascending year order.

    The input has one row per calendar year, so the ranking window works on
    a few dozen rows.
    """
    return stats.select(F.row_number().over(Window.orderBy("year")).alias("rank"), *stats.columns)
