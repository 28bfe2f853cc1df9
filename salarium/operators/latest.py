"""One current row per vacancy from repeated harvests.

The winner of a vacancy is the maximum of one ordering struct, an
associative and commutative choice: merging in any number of batches, in
any order, gives the same table, and partial aggregation keeps a vacancy
with very many copies from landing on one task in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.operators.rates import clean_bounds
from salarium.sources.buckets import BUCKETS, merge_into_buckets, read_buckets

LATEST_SCHEMA = (
    "vacancy_id bigint, name string, salary_from double, salary_to double, salary_currency string, "
    "area_name string, published_at string, loaded_at timestamp_ntz"
)
LATEST_COLUMNS = tuple(field.split()[0] for field in LATEST_SCHEMA.split(", "))

# Greatest loaded_at wins; then greatest salary_to, then salary_from (null
# lowest); the remaining fields only make ties between different rows
# deterministic, and exact copies collapse.
ORDER = (
    "loaded_at",
    "salary_to",
    "salary_from",
    "name",
    "salary_currency",
    "area_name",
    "published_at",
)


def latest_postings(postings: DataFrame) -> DataFrame:
    """One row per vacancy_id: the latest load, ties broken as above."""
    rows = clean_bounds(postings.select(*LATEST_COLUMNS))
    best = rows.groupBy("vacancy_id").agg(F.max(F.struct(*ORDER)).alias("_w"))
    return best.select("vacancy_id", *(F.col(f"_w.{c}").alias(c) for c in LATEST_COLUMNS[1:]))


def upsert_latest(path: str, batch: DataFrame, buckets: int = BUCKETS) -> None:
    """Merge ``batch`` into the current-postings table stored at ``path``.

    Only buckets with a vacancy of the batch are rewritten.
    """
    merge_into_buckets(path, batch.select(*LATEST_COLUMNS), "vacancy_id", LATEST_SCHEMA, latest_postings, buckets)


def current_postings(spark: SparkSession, path: str) -> DataFrame:
    """The current-postings table stored at ``path``."""
    return read_buckets(spark, path, LATEST_SCHEMA)
