"""Stretches of time that no harvest run has covered completely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salarium.operators.harvest import missing_of
from salarium.workspace import checkpointed


def _covered_before(*within: str) -> Column:
    """The latest end among the stretches that begin earlier."""
    order = Window.partitionBy(*within).orderBy("start", "end")
    return F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))


def merged(stretches: DataFrame, *within: str) -> DataFrame:
    """(within..., start, end): stretches that overlap or touch, joined."""
    opens = F.when(F.col("start") <= _covered_before(*within), 0).otherwise(1)
    number = F.sum("_opens").over(Window.partitionBy(*within).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0))
    numbered = stretches.withColumn("_opens", opens).withColumn("_no", number)
    return numbered.groupBy(*within, "_no").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_no")


def _days(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("day")


def coverage_gaps(page_keys: DataFrame) -> DataFrame:
    """(gap_from, gap_to, attempts) between the first and last instant asked for.

    ``page_keys`` comes from ``harvest.page_keys``.  A slice covers its window
    if none of its pages is missing.  ``attempts`` counts the slices that
    asked for a part of the gap.  Stretches are joined within each run first,
    so only a few for each run are put in one order.
    """
    windows = page_keys.groupBy("run_id", "slice_no").agg(F.max("date_from").alias("start"), F.min("date_to").alias("end")).where("end > start")
    failed = missing_of(page_keys).select("run_id", "slice_no").distinct()
    per_run = merged(windows.join(failed, ["run_id", "slice_no"], "left_anti"), "run_id").select("start", "end")
    span = page_keys.agg(F.min("date_from").alias("lo"), F.max("date_to").alias("hi")).where("lo IS NOT NULL")
    edges = span.select(F.explode(F.array("lo", "hi")).alias("start")).withColumn("end", F.col("start"))
    before = per_run.unionByName(edges).withColumn("before", _covered_before())
    gaps = checkpointed(before.where("start > before").select(F.col("before").alias("gap_from"), F.col("start").alias("gap_to")))
    # Slices and gaps meet by the days they touch.
    asked = windows.join(failed, ["run_id", "slice_no"]).select("run_id", "slice_no", "start", "end", _days(F.col("start"), F.col("end")))
    met = gaps.select("gap_from", "gap_to", _days(F.col("gap_from"), F.col("gap_to"))).join(asked, "day")
    tried = (
        met.where("start < gap_to AND end > gap_from").groupBy("gap_from").agg(F.count_distinct("run_id", "slice_no").alias("attempts"))
    )
    return gaps.join(tried, "gap_from", "left").select("gap_from", "gap_to", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))
