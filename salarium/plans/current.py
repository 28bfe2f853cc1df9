"""Stored postings by vacancy: the current table, latest load winning, and the
history of all versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.operators.history import merge_history, stored_history
from salarium.operators.latest import LATEST_COLUMNS, current_postings, upsert_latest
from salarium.plans import inputs
from salarium.workspace import new_dir


def _halves(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """The landed postings in two parts, by a hash of the load: each has some loads of a vacancy."""
    postings = inputs.postings(spark, tables_dir, *LATEST_COLUMNS)
    half = F.pmod(F.xxhash64("vacancy_id", "loaded_at"), F.lit(2))
    return [postings.where(half == i) for i in range(2)]


def postings_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the landed postings, half by half, into a new current-postings
    table by vacancy_id and return the stored table."""
    path = new_dir(spark, "current_postings")
    for half in _halves(spark, tables_dir):
        upsert_latest(path, half)
    return current_postings(spark, path)


POSTINGS_LATEST_UPSERT_SQL = """
SELECT vacancy_id, w.loaded_at, w.salary_to, w.salary_from, w.name, w.salary_currency, w.area_name, w.published_at
FROM (SELECT vacancy_id,
             max({'loaded_at': loaded_at,
                  'salary_to': CASE WHEN isnan(salary_to) THEN NULL ELSE salary_to END,
                  'salary_from': CASE WHEN isnan(salary_from) THEN NULL ELSE salary_from END,
                  'name': name, 'salary_currency': salary_currency, 'area_name': area_name,
                  'published_at': published_at}) AS w
      FROM postings GROUP BY vacancy_id)
"""


def posting_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed postings, half by half, into a new history table and return it."""
    path = new_dir(spark, "posting_history")
    for half in _halves(spark, tables_dir):
        merge_history(path, half)
    return stored_history(spark, path)


POSTING_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT vacancy_id, loaded_at,
                  {'name': name, 'salary_from': CASE WHEN isnan(salary_from) THEN NULL ELSE salary_from END,
                   'salary_to': CASE WHEN isnan(salary_to) THEN NULL ELSE salary_to END,
                   'salary_currency': salary_currency, 'area_name': area_name, 'published_at': published_at} AS v
           FROM postings),
     s AS (SELECT * FROM l WINDOW w AS (PARTITION BY vacancy_id ORDER BY loaded_at)
           QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w)
SELECT vacancy_id, unnest(v), loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY vacancy_id ORDER BY loaded_at) AS valid_to
FROM s
"""
