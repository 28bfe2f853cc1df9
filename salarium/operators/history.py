"""Every version of each posting with the time it held.

The stored table has every distinct load, because an old load that arrives late
can split a version in two, and only the loads after it tell where the second
one begins.  The load that begins a version is marked and carries its end, so
the history is a part of that table and a merge writes its rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.operators.latest import LATEST_COLUMNS, LATEST_SCHEMA
from salarium.operators.rates import clean_bounds
from salarium.sources.buckets import BUCKETS, merge_into_buckets, read_buckets

_STORED = f"{LATEST_SCHEMA}, valid_to timestamp_ntz, starts boolean"

_VALUES = ("name", "salary_from", "salary_to", "salary_currency", "area_name", "published_at")


def versions(postings: DataFrame) -> DataFrame:
    """(vacancy_id, the six values, valid_from, valid_to): one row for each
    longest run of loads that agree; ``valid_to`` is null for the last."""
    loads = clean_bounds(postings.select(*LATEST_COLUMNS)).distinct()
    by_load = Window.partitionBy("vacancy_id").orderBy("loaded_at", *_VALUES)
    before = F.lag(F.struct(*_VALUES)).over(by_load)
    starts = loads.withColumn("_same", before.eqNullSafe(F.struct(*_VALUES))).where("NOT _same")
    return starts.select(
        "vacancy_id", *_VALUES, F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_load).alias("valid_to")
    )


def _marked_loads(loads: DataFrame) -> DataFrame:
    """Loads without their copies; ``starts`` marks those that begin a version, which ends at ``valid_to``."""
    by_load = Window.partitionBy("vacancy_id").orderBy("loaded_at", *_VALUES)
    before, values = F.lag(F.struct("loaded_at", *_VALUES)).over(by_load), F.struct(*_VALUES)
    told = loads.select(*LATEST_COLUMNS, before.alias("_before")).where(~F.col("_before").eqNullSafe(F.struct("loaded_at", *_VALUES)))
    same = F.col("_before").isNotNull() & F.struct(*(F.col(f"_before.{c}").alias(c) for c in _VALUES)).eqNullSafe(values)
    marked = told.select(*LATEST_COLUMNS, (~same).alias("starts"))
    # From the last load back, so that each looks up the start after it at once.
    back = Window.partitionBy("vacancy_id").orderBy(*(F.desc(c) for c in ("loaded_at", *_VALUES))).rowsBetween(Window.unboundedPreceding, -1)
    return marked.withColumn("valid_to", F.last(F.when(F.col("starts"), F.col("loaded_at")), ignorenulls=True).over(back))


def merge_history(path: str, batch: DataFrame, buckets: int = BUCKETS) -> None:
    """Add a batch of loads to the history stored at ``path``.

    Only buckets with a vacancy of the batch are rewritten.  A batch that is
    merged twice, or after later ones, changes nothing else.
    """
    new = clean_bounds(batch.select(*LATEST_COLUMNS)).distinct()
    merge_into_buckets(path, new, "vacancy_id", _STORED, _marked_loads, buckets)


def stored_history(spark: SparkSession, path: str) -> DataFrame:
    """The history stored at ``path``, as ``versions`` returns it."""
    starts = read_buckets(spark, path, _STORED).where("starts")
    return starts.select("vacancy_id", *_VALUES, F.col("loaded_at").alias("valid_from"), "valid_to")
