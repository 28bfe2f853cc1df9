"""Places of rows in an order that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salarium.workspace import checkpointed


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with place (from 0 within its ``group``, by ``order``) and size, the rows of its group.

    The rows are dealt by ranges of (group, order), so a large group lies in
    several tasks.  A row's place is its place in its task plus the rows of
    its group in earlier tasks; only one count for each group and task is
    ranked.  ``group`` may not be null; in ``order`` nulls come first.
    """
    row, task = F.monotonically_increasing_id(), F.shiftright("_row", 33)
    dealt = checkpointed(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_row", row))
    counts = dealt.groupBy(group, task.alias("_task")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    own = Window.partitionBy(group)
    starts = counts.select(
        F.col(group).alias("_group"), "_task", F.sum("_n").over(own).alias("size"),
        (F.sum("_n").over(own.orderBy("_task")) - F.col("_n") - F.col("_first")).alias("_shift"),
    )
    found = dealt.join(starts, (F.col(group) == F.col("_group")) & (task == F.col("_task")))
    return found.select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("place"), "size")
