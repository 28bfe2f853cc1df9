"""Stored tables whose rows lie in buckets by a hash of their key.

A merge reads and rewrites only the buckets that its batch touches.  It writes
them into a folder of its own and then names them in the table's log.  Readers
take each bucket from the latest folder that the log names for it, so they
never see half a merge, and nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of a new table.  A merge rewrites whole buckets, in as many tasks as their size asks for: large tables want many.
BUCKETS = 16

_LOG = "version string, bucket int, buckets int"


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _buckets(spark: SparkSession, path: str, turn: int | None = None) -> dict[int, tuple[str, int]]:
    """For each bucket with rows, the folder they lie in and the number of buckets; empty if there is no table yet.

    With ``turn``, as it was before the merge of that number.
    """
    try:
        log = spark.read.schema(_LOG).parquet(f"{path}/_log")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    if turn is not None:
        log = log.where(F.col("version") < f"v{turn:020d}")
    latest = log.groupBy("bucket").agg(F.max("version"), F.max("buckets")).collect()  # a row a bucket
    return {bucket: (f"{path}/{version}/bucket={bucket}", buckets) for bucket, version, buckets in latest}


def _rows(spark: SparkSession, schema: str, folders: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def bucket_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Where the current rows of each bucket lie; empty if there is no table yet."""
    return {bucket: folder for bucket, (folder, _) in _buckets(spark, path).items()}


def read_buckets(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current rows of the table."""
    return _rows(spark, schema, list(bucket_folders(spark, path).values()))


def write_buckets(rows: DataFrame, path: str, key: str, buckets: int, touched: set[int], turn: int | None = None) -> DataFrame:
    """Make ``rows`` the whole content of the buckets ``touched``, in which all of them lie; returns them as stored."""
    spark = rows.sparkSession
    version = f"v{time.time_ns() if turn is None else turn:020d}_{uuid.uuid4().hex[:8]}"
    placed = rows.withColumn("bucket", bucket_of(key, buckets)).hint("rebalance", "bucket")
    placed.write.partitionBy("bucket").parquet(f"{path}/{version}")
    log = spark.createDataFrame([(version, bucket, buckets) for bucket in sorted(touched)], _LOG)
    log.coalesce(1).write.mode("append").parquet(f"{path}/_log")
    return spark.read.schema(rows.schema).parquet(f"{path}/{version}")


def merge_into_buckets(
    path: str,
    batch: DataFrame,
    key: str,
    schema: str,
    combine: Callable[[DataFrame], DataFrame],
    buckets: int = BUCKETS,
    turn: int | None = None,
) -> tuple[DataFrame, int, set[int]]:
    """Merge ``batch`` into the table at ``path``, which the first merge creates.

    ``combine`` turns the stored and the new rows of some keys into the rows to
    store; both have the columns of ``schema``.  It has to keep every key.
    ``buckets`` counts for a new table; a stored one keeps its number.  Returns
    the new content of the buckets touched, the number of buckets, and which
    were touched.

    The merges of a stream carry the numbers of its batches as ``turn``, all of
    them: one that is repeated starts again from the table before its first try.
    """
    spark = batch.sparkSession
    stored = _buckets(spark, path, turn)
    buckets = next((n for _, n in stored.values()), buckets)
    touched = {r[0] for r in batch.select(bucket_of(key, buckets)).distinct().collect()}  # a row a bucket
    new = batch.to(spark.createDataFrame([], schema).schema)
    if not touched:
        return new, buckets, touched
    old = _rows(spark, schema, [folder for bucket, (folder, _) in stored.items() if bucket in touched])
    return write_buckets(combine(old.unionByName(new)), path, key, buckets, touched, turn), buckets, touched
