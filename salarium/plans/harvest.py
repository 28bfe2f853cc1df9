"""Jobs over landed API pages of harvest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.operators import harvest, vacancy_rows
from salarium.plans import inputs
from salarium.plans.frame import FRAME_SALARY_SQL, RATES_CTE_SQL
from salarium.sources import api_pages
from salarium.sources.csv_files import write_csv
from salarium.sources.tables import POSTING_COLUMNS
from salarium.workspace import checkpointed, new_dir

# Page bodies that are JSON objects, with their integer page count.
PARSED_PAGES_SQL = """
SELECT fetch_id, run_id, slice_no, page_no, http_status, date_from, date_to, body,
       coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_json,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT'
                 AND json_type(body, '$.pages') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(body, '$.pages') AS INTEGER) END END AS reported_pages
FROM api_pages"""

_ITEM_COLUMNS_SQL = """
it ->> 'name' AS name, TRY_CAST(it -> 'salary' ->> 'from' AS DOUBLE) AS salary_from,
TRY_CAST(it -> 'salary' ->> 'to' AS DOUBLE) AS salary_to, it -> 'salary' ->> 'currency' AS salary_currency,
it -> 'area' ->> 'name' AS area_name, it ->> 'published_at' AS published_at"""


def _run_pages(spark: SparkSession, tables_dir: str, run_id: int | None) -> tuple[DataFrame, int]:
    pages = inputs.pages(spark, tables_dir)
    if run_id is None:
        run_id = pages.agg(F.min("run_id")).first()[0]
    return pages.where(F.col("run_id") == F.lit(run_id)), run_id


def vacancies_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of every page body that is a JSON object with items."""
    return api_pages.vacancies_from_json(inputs.pages(spark, tables_dir))


VACANCIES_FROM_JSON_SQL = f"""
SELECT fetch_id, {_ITEM_COLUMNS_SQL}
FROM (SELECT fetch_id, unnest(CASE WHEN is_json AND json_type(body, '$.items') = 'ARRAY'
                                   THEN CAST(json_extract(body, '$.items') AS JSON[]) END) AS it
      FROM ({PARSED_PAGES_SQL}))
"""


def harvest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages kept by each slice's own page count."""
    return harvest.harvest_pages(inputs.pages(spark, tables_dir))


_KEPT_SQL = """
WITH good AS (SELECT * FROM ({parsed}) WHERE http_status = 200 AND {cond}),
     firsts AS (SELECT * FROM good
                QUALIFY row_number() OVER (PARTITION BY run_id, slice_no, page_no ORDER BY fetch_id) = 1),
     cuts AS (SELECT run_id, slice_no, min(page_no) FILTER (WHERE page_no = reported_pages) AS cut
              FROM firsts GROUP BY run_id, slice_no)
SELECT f.fetch_id, f.run_id, f.slice_no, f.page_no FROM firsts f JOIN cuts c USING (run_id, slice_no)
WHERE c.cut IS NULL OR f.page_no < c.cut"""

HARVEST_PAGES_SQL = _KEPT_SQL.format(parsed=PARSED_PAGES_SQL, cond="reported_pages IS NOT NULL")

# Kept pages of every run when any JSON object body counts as usable.
KEPT_ANY_JSON_SQL = _KEPT_SQL.format(parsed=PARSED_PAGES_SQL, cond="is_json")
ITEM_COLUMNS_SQL = _ITEM_COLUMNS_SQL


def harvest_recent_postings(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Flat six-column postings of one harvest run (the first run by id when
    none is given).  Rejected pages are written to a quarantine table and
    the postings to CSV."""
    pages, run_id = _run_pages(spark, tables_dir, run_id)
    out = new_dir(spark, f"harvest_run_{run_id}")
    parsed = api_pages.parse_pages(pages, "fetch_id", "run_id", "slice_no", "page_no", "http_status")
    harvest.rejected_pages(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    rows = checkpointed(harvest.harvested_postings(pages).select(*api_pages.RAW_POSTING_COLUMNS))
    write_csv(rows, f"{out}/postings", overwrite=True)
    return rows


HARVEST_RECENT_POSTINGS_SQL = f"""
WITH kept AS ({_KEPT_SQL.format(parsed=PARSED_PAGES_SQL, cond="is_json")})
SELECT {_ITEM_COLUMNS_SQL}
FROM (SELECT unnest(CASE WHEN json_valid(a.body) AND json_type(a.body, '$.items') = 'ARRAY'
                          THEN CAST(json_extract(a.body, '$.items') AS JSON[]) END) AS it
      FROM api_pages a JOIN kept k USING (fetch_id)
      WHERE a.run_id = (SELECT min(run_id) FROM api_pages))
"""


def harvest_to_salaries(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """One run's harvested postings converted to rouble salaries at the
    stored monthly rates; also written as CSV."""
    pages, run_id = _run_pages(spark, tables_dir, run_id)
    raw = harvest.harvested_postings(pages)
    out = checkpointed(vacancy_rows.normalised_postings(raw, inputs.rate_lookup(spark, tables_dir)))
    write_csv(out, new_dir(spark, f"harvest_salaries_{run_id}"), overwrite=True)
    return out


def missing_harvest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages a run should have landed but did not, for re-fetching."""
    return harvest.missing_pages(inputs.pages(spark, tables_dir))


MISSING_HARVEST_PAGES_SQL = f"""
WITH p AS ({PARSED_PAGES_SQL}),
     s AS (SELECT run_id, slice_no, min(date_from) AS date_from, min(date_to) AS date_to,
                  max(reported_pages) FILTER (WHERE http_status = 200 AND reported_pages IS NOT NULL) AS pmax,
                  count_if(http_status = 200 AND reported_pages IS NOT NULL) AS good
           FROM p GROUP BY run_id, slice_no),
     e AS (SELECT run_id, slice_no, date_from, date_to,
                  unnest(CASE WHEN good = 0 THEN [0] ELSE range(0, pmax) END) AS page_no FROM s)
SELECT e.run_id, e.slice_no, CAST(e.page_no AS INTEGER) AS page_no, e.date_from, e.date_to FROM e
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.run_id = e.run_id AND p.slice_no = e.slice_no
                  AND p.page_no = e.page_no AND p.http_status = 200 AND p.reported_pages IS NOT NULL)
"""


def harvest_run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per harvest run: slices, fetches, distinct and repeated pages, error
    and unparsable pages, pages still missing, pages kept and items."""
    return harvest.run_quality(inputs.pages(spark, tables_dir))


HARVEST_RUN_QUALITY_SQL = f"""
WITH p AS ({PARSED_PAGES_SQL}),
     f AS (SELECT run_id, count(*) AS fetches, count_if(http_status <> 200) AS error_pages,
                  count_if(http_status = 200 AND NOT is_json) AS unparsable_pages FROM p GROUP BY run_id),
     k AS (SELECT run_id, count(DISTINCT slice_no) AS slices, count(DISTINCT (slice_no, page_no)) AS distinct_pages,
                  count(*) - count(DISTINCT (slice_no, page_no)) AS repeated_fetches FROM p GROUP BY run_id),
     m AS (SELECT run_id, count(*) AS missing_pages FROM ({MISSING_HARVEST_PAGES_SQL}) GROUP BY run_id),
     kept AS ({_KEPT_SQL.format(parsed=PARSED_PAGES_SQL, cond="is_json")}),
     kp AS (SELECT run_id, count(*) AS kept_pages FROM kept GROUP BY run_id),
     it AS (SELECT a.run_id, sum(coalesce(CASE WHEN json_valid(a.body) THEN json_array_length(a.body, '$.items') END, 0)) AS items
            FROM api_pages a JOIN kept USING (fetch_id) GROUP BY a.run_id)
SELECT f.run_id, k.slices, f.fetches, k.distinct_pages, k.repeated_fetches, f.error_pages, f.unparsable_pages,
       coalesce(m.missing_pages, 0) AS missing_pages, coalesce(kp.kept_pages, 0) AS kept_pages,
       CAST(coalesce(it.items, 0) AS BIGINT) AS items
FROM f JOIN k USING (run_id) LEFT JOIN m USING (run_id) LEFT JOIN kp USING (run_id) LEFT JOIN it USING (run_id)
"""


HARVEST_TO_SALARIES_SQL = f"""
WITH {RATES_CTE_SQL},
     h AS ({HARVEST_RECENT_POSTINGS_SQL}),
     priced AS (
       SELECT h.*, h.salary_from AS lo, h.salary_to AS hi,
              CASE WHEN h.salary_currency = 'RUR' THEN CAST(1 AS DOUBLE) ELSE r.rate END AS rate
       FROM h LEFT JOIN rates r ON r.month = left(h.published_at, 7) AND r.currency = h.salary_currency)
SELECT name, {FRAME_SALARY_SQL} AS salary, area_name, published_at FROM priced
"""


def harvest_to_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current posting for each vacancy of all landed runs, merged into a
    new stored table, runs with even numbers first; rejected pages are written
    to a quarantine table."""
    pages, out = inputs.pages(spark, tables_dir), new_dir(spark, "harvested_postings")
    parsed = api_pages.parse_pages(pages, "fetch_id", "run_id", "slice_no", "page_no", "http_status")
    harvest.rejected_pages(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    for rest in (0, 1):
        harvest.merge_sightings(f"{out}/postings", pages.where(F.pmod("run_id", F.lit(2)) == rest))
    return harvest.current_sightings(spark, f"{out}/postings").select(*POSTING_COLUMNS)


HARVEST_TO_POSTINGS_SQL = f"""
WITH p AS (SELECT a.fetch_id, a.fetched_at, CAST(json_extract(a.body, '$.items') AS JSON[]) AS items
           FROM api_pages a JOIN ({HARVEST_PAGES_SQL}) USING (fetch_id) WHERE json_type(a.body, '$.items') = 'ARRAY'),
     i AS (SELECT fetch_id, fetched_at, unnest(items) AS it, generate_subscripts(items, 1) AS place FROM p)
SELECT TRY_CAST(it ->> 'id' AS BIGINT) AS vacancy_id, {_ITEM_COLUMNS_SQL}, CAST(fetched_at AS TIMESTAMP) AS loaded_at
FROM i WHERE TRY_CAST(it ->> 'id' AS BIGINT) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY TRY_CAST(it ->> 'id' AS BIGINT) ORDER BY fetched_at DESC, fetch_id DESC, place DESC) = 1
"""
