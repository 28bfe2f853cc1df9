"""Statistics per city, thresholds and the ten-city rankings.

A city aggregate is one grouped count and sum; partial aggregation before
the shuffle absorbs the hot city (about a tenth of all rows).  The city
table (one row per city, however many postings) is written to the
checkpoint folder once, and the total, the shares and both rankings read
that small table, so the postings are scanned once per report.  Totals
are scalar subqueries, evaluated once.  Rankings are ``orderBy().limit(k)``,
which Spark runs as a per-partition top-k followed by a merge of k rows
per partition; only those k rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from salarium.functions.formatting import percent_text
from salarium.operators.year_stats import floored_mean
from salarium.settings import OTHERS_LABEL, TOP_K
from salarium.workspace import checkpointed


def count_by_city(rows: DataFrame) -> DataFrame:
    """(area_name, n): rows per exact city text; null is one group."""
    return rows.groupBy("area_name").agg(F.count(F.lit(1)).alias("n"))


def city_sums(rows: DataFrame, drop_null_city: bool = True) -> DataFrame:
    """(area_name, n, _sum, _known): rows, salary sum and non-null salaries."""
    if drop_null_city:
        rows = rows.where(F.col("area_name").isNotNull())
    return rows.groupBy("area_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("salary").alias("_sum"), F.count("salary").alias("_known")
    )


def _total(cities: DataFrame) -> Column:
    return cities.select(F.coalesce(F.sum("n"), F.lit(0))).scalar()


def with_shares(cities: DataFrame) -> DataFrame:
    """Adds ``total`` (rows over all cities) and ``share`` = n / total."""
    total = _total(cities)
    return cities.withColumn("total", total).withColumn("share", F.col("n") / F.col("total"))


def salary_by_city(rows: DataFrame) -> DataFrame:
    """(area_name, avg_salary): floor(sum of known salaries / city rows);
    rows without a city left out; 0 if all salaries are null."""
    return city_sums(rows).select(
        "area_name", floored_mean(F.col("_sum"), F.col("n")).alias("avg_salary")
    )


def frame_share(rows: DataFrame) -> DataFrame:
    """(area_name, n, total, share) over rows with a city, unrounded."""
    return with_shares(checkpointed(count_by_city(rows.where(F.col("area_name").isNotNull()))))


def frame_qualifies() -> Column:
    """More than one percent of rows with a city, decided exactly."""
    return F.col("n") * 100 > F.col("total")


def strict_share(rows: DataFrame) -> DataFrame:
    """(area_name, n, _sum, total, share): share = n / total rounded half to
    even at four decimals; every row counts in the total."""
    return strict_share_of(checkpointed(city_sums(rows, drop_null_city=False)))


def strict_qualifies() -> Column:
    """At least floor(total / 100) rows; under 200 rows every city passes."""
    return F.col("n") >= F.floor(F.col("total") / 100)


def sql_share(rows: DataFrame) -> DataFrame:
    """(area_name, k, share): salaried rows per city over all rows, rounded
    half away from zero to four decimals; a null city is a group."""
    cities = with_shares(checkpointed(city_sums(rows, drop_null_city=False)))
    return cities.select(
        "area_name",
        F.col("_known").alias("k"),
        F.round(F.col("_known") / F.col("total"), 4).alias("share"),
    )


def ranked(df: DataFrame, order: list[Column], k: int = TOP_K) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` from 1.

    The ranking window runs over the k rows left by the limit.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_salary_frame(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """(rank, area_name, avg_salary): best floored means among qualifying cities."""
    return top_salary_frame_of(checkpointed(city_sums(rows)), k)


def top_salary_frame_of(cities: DataFrame, k: int = TOP_K) -> DataFrame:
    """``top_salary_frame`` for a table summed per non-null city: (area_name, n, _sum)."""
    qualifying = with_shares(cities).where(frame_qualifies()).withColumn(
        "avg_salary", floored_mean(F.col("_sum"), F.col("n"))
    )
    top = ranked(qualifying, [F.desc("avg_salary"), F.asc("area_name")], k)
    return top.select("rank", "area_name", "avg_salary")


def top_share_frame(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """(rank, area_name, share): largest qualifying cities by rows."""
    return top_share_frame_of(checkpointed(count_by_city(rows.where(F.col("area_name").isNotNull()))), k)


def top_share_frame_of(cities: DataFrame, k: int = TOP_K) -> DataFrame:
    """``top_share_frame`` for a table counted per non-null city: (area_name, n)."""
    top = ranked(with_shares(cities).where(frame_qualifies()), [F.desc("n"), F.asc("area_name")], k)
    return top.select("rank", "area_name", "share")


def strict_share_of(cities: DataFrame) -> DataFrame:
    """``strict_share`` for a table already summed per city: (area_name, n, _sum)."""
    return with_shares(cities).withColumn("share", F.bround(F.col("share"), 4))


def top_salary_strict(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """(rank, area_name, avg_salary): qualifying cities by unfloored mean."""
    return top_salary_strict_of(checkpointed(city_sums(rows, drop_null_city=False)), k)


def top_salary_strict_of(cities: DataFrame, k: int = TOP_K) -> DataFrame:
    """``top_salary_strict`` for a table already summed per city."""
    qualifying = strict_share_of(cities).where(strict_qualifies())
    qualifying = qualifying.withColumn("_mean", F.col("_sum") / F.col("n")).withColumn(
        "avg_salary", floored_mean(F.col("_sum"), F.col("n"))
    )
    top = ranked(qualifying, [F.desc("_mean"), F.asc("area_name")], k)
    return top.select("rank", "area_name", "avg_salary")


def top_share_strict(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """(rank, area_name, share): qualifying cities by rounded share."""
    return top_share_strict_of(checkpointed(city_sums(rows, drop_null_city=False)), k)


def top_share_strict_of(cities: DataFrame, k: int = TOP_K) -> DataFrame:
    """``top_share_strict`` for a table already summed per city."""
    qualifying = strict_share_of(cities).where(strict_qualifies())
    top = ranked(qualifying, [F.desc("share"), F.asc("area_name")], k)
    return top.select("rank", "area_name", "share")


def top_share_sql(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """(rank, area_name, proc): most salaried rows, share as percent text."""
    top = ranked(sql_share(rows), [F.desc("k"), F.asc_nulls_last("area_name")], k)
    return top.select("rank", "area_name", percent_text(F.col("share")).alias("proc"))


def side_by_side(by_salary: DataFrame, by_share: DataFrame) -> DataFrame:
    """(rank, salary_city, avg_salary, share_city, share): two ranked lists
    paired by position; as many rows as the shorter list."""
    a = by_salary.select("rank", F.col("area_name").alias("salary_city"), "avg_salary")
    b = by_share.select("rank", F.col("area_name").alias("share_city"), "share")
    return a.join(F.broadcast(b), "rank", "inner").select(
        F.col("rank").cast("int").alias("rank"), "salary_city", "avg_salary", "share_city", "share"
    )


def share_with_other(top: DataFrame) -> DataFrame:
    """(label, share): an 'others' slice of 1 minus the listed shares, then
    the listed cities; the shares sum to 1."""
    other = top.agg((F.lit(1.0) - F.coalesce(F.sum("share"), F.lit(0.0))).alias("share")).select(
        F.lit(OTHERS_LABEL).alias("label"), "share"
    )
    return other.unionByName(top.select(F.col("area_name").alias("label"), "share"))


def major_city_rows(rows: DataFrame, *keep: str) -> DataFrame:
    """Rows in cities holding more than one percent of rows with a city.

    At most 99 cities can pass, so the passing list is broadcast for the
    semi-join.
    """
    passing = frame_share(rows).where(frame_qualifies()).select("area_name")
    return rows.join(F.broadcast(passing), "area_name", "left_semi").select(*keep, "area_name")
