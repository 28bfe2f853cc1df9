"""Pay over time: rolling quartiles from stored summaries, and an index at constant mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.functions.text import single_spaced

#: Size of a quantile sketch: ranks are off by about 0.3 percent at most.
SKETCH_SIZE = 1000


def monthly_summaries(rows: DataFrame) -> DataFrame:
    """(level, month, area_name, n, sketch): the salaries of each month, per city and over all rows.

    ``rows`` has published_at, area_name and salary; those without a salary or
    a valid month are left out.  Sketches of any months can be merged.
    """
    day = F.try_to_date(F.concat(F.substring("published_at", 1, 7), F.lit("-01")), "yyyy-MM-dd")
    priced = rows.select(
        F.when(F.col("published_at").rlike("^[0-9]{4}-[0-9]{2}"), day).alias("month"), "area_name", F.col("salary").cast("long").alias("salary")
    ).where("month IS NOT NULL AND salary IS NOT NULL")
    summed = priced.groupingSets([["month", "area_name"], ["month"]], "month", "area_name").agg(
        F.grouping("area_name").alias("_all"), F.count("*").alias("n"), F.kll_sketch_agg_bigint("salary", SKETCH_SIZE).alias("sketch")
    )
    level = F.when(F.col("_all") == 1, "total").otherwise("city")
    return summed.select(level.alias("level"), "month", "area_name", "n", "sketch").where("level = 'total' OR area_name IS NOT NULL")


def rolling_quartiles(summaries: DataFrame, months: int) -> DataFrame:
    """(level, month, area_name, n, q1, median, q3) of the ``months`` months up to each one.

    Each stored summary goes to the windows that it is part of; no window goes
    beyond the last summarised month.
    """
    last = summaries.agg(F.max("month")).first()[0]
    until = F.least(F.add_months("month", months - 1), F.lit(last))
    spread = summaries.withColumn("month", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))))
    windows = spread.groupBy("level", "month", "area_name").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    quartile = lambda p: F.kll_sketch_get_quantile_bigint("sketch", F.lit(p))
    return windows.select(
        "level", F.date_format("month", "yyyy-MM").alias("month"), "area_name", "n",
        quartile(0.25).alias("q1"), quartile(0.5).alias("median"), quartile(0.75).alias("q3"),
    )


def constant_mix_index(rows: DataFrame) -> DataFrame:
    """(year, base_year, cells, index): pay for the same title in the same city, chained from year to year.

    ``rows`` has year, name, area_name and salary.  A cell is a city and a
    title, without regard to case and spacing.  The link of two years is the
    mean rise of the mean log salary over the cells that both have, weighted
    by the smaller count, so a shift between cities or titles does not move
    it.  A year that shares no cell with the one before starts anew at 100.
    """
    title = single_spaced(F.lower("name"))
    cells = rows.where("year IS NOT NULL AND salary > 0 AND name IS NOT NULL AND area_name IS NOT NULL").groupBy(
        "area_name", title.alias("title"), "year"
    ).agg(F.count("*").alias("n"), F.avg(F.ln("salary")).alias("pay"))
    order = Window.orderBy("year")  # a row a year from here on
    years = cells.groupBy("year").agg(F.count("*").alias("_own")).withColumn("before", F.lag("year").over(order))
    # A cell's previous row counts only if it is of the year before.
    cell = Window.partitionBy("area_name", "title").orderBy("year")
    paired = cells.withColumns({f"last_{c}": F.lag(c).over(cell) for c in ("year", "n", "pay")}).join(F.broadcast(years), "year")
    shared = F.when(F.col("last_year") == F.col("before"), F.least("n", "last_n"))
    links = paired.groupBy("year").agg(
        F.count(shared).alias("cells"), (F.sum(shared * (F.col("pay") - F.col("last_pay"))) / F.sum(shared)).alias("rise")
    )
    chained = links.withColumn("_chain", F.count_if(F.col("cells") == 0).over(order))
    chain = Window.partitionBy("_chain").orderBy("year")
    return chained.select(
        "year", F.first("year").over(chain).alias("base_year"), "cells",
        (100 * F.exp(F.sum(F.coalesce("rise", F.lit(0.0))).over(chain))).alias("index"),
    )
