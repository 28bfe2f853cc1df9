"""Stored tables in the shared work folder.

* Append tables are a Parquet folder that grows with each load.
* Replaced tables are versioned: each replace writes a complete new version
  folder and then records it in the table's version log, so readers never
  see a half-written table and nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "_versions"


def _balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows grouped by the partition columns into evenly sized write tasks.

    Without it every write task would emit a file per partition value.  The
    rebalance hint lets adaptive execution split large partition values
    (recent years hold most postings) and merge small ones.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create the table if missing, else append the rows to it."""
    writer = _balanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Make ``df`` the whole content of the versioned table at ``path``.

    Returns the new version's folder.
    """
    version = f"v{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"
    folder = f"{path}/{version}"
    writer = _balanced(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    spark = df.sparkSession
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(
        f"{path}/{_LOG}"
    )
    return folder


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete version of a replaced table."""
    latest = spark.read.parquet(f"{path}/{_LOG}").agg(F.max("version")).first()[0]
    if latest is None:
        raise FileNotFoundError(f"no stored version under {path}")
    return f"{path}/{latest}"


def read_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The current content of a replaced table."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(current_version(spark, path))


def run_query(
    spark: SparkSession,
    sql_text: str,
    views: Mapping[str, DataFrame],
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL text over named DataFrames with bound ``:name`` parameters.

    Values are bound, never pasted into the text, so quotes in them are
    literal.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql_text, args=dict(args or {}))
