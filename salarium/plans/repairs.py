"""Jobs that find and mend what the landed data lack: rates, harvested time, sound salaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salarium.operators import coverage, harvest, outliers, rates
from salarium.operators.latest import LATEST_COLUMNS
from salarium.operators.vacancy_rows import frame_salary
from salarium.plans import inputs
from salarium.plans.frame import FRAME_SALARY_SQL, RATES_CTE_SQL
from salarium.plans.harvest import MISSING_HARVEST_PAGES_SQL
from salarium.plans.postings import YEAR_SQL
from salarium.plans.rate_docs import RATES_FROM_XML_SQL
from salarium.sources.api_pages import parse_pages
from salarium.sources.rate_docs import rates_from_xml


def salaries_at_last_known_rate(spark: SparkSession, tables_dir: str, max_months: int = 3) -> DataFrame:
    """One rouble salary per posting at the last rate known in its month, from
    the stored table or the landed documents, at most ``max_months`` old; tells
    which rate it took."""
    quoted = rates.checked_lookup(rates_from_xml(inputs.rate_docs(spark, tables_dir)))
    carried = rates.small_lookup(rates.carried_rates(inputs.rate_lookup(spark, tables_dir), quoted, max_months))
    postings = inputs.postings(spark, tables_dir, "vacancy_id", *inputs.POSTING_FIELDS)
    priced = rates.attach_monthly_rate(rates.clean_bounds(postings), carried, known=("rate_month", "rate_source"))
    return priced.select("vacancy_id", "name", frame_salary().alias("salary"), "area_name", "published_at", "rate_month", "rate_source")


SALARIES_AT_LAST_KNOWN_RATE_SQL = f"""
WITH {RATES_CTE_SQL},
     q AS (SELECT month, currency, max(rate) AS rate FROM ({RATES_FROM_XML_SQL}) WHERE rate IS NOT NULL GROUP BY month, currency),
     known AS (SELECT *, 'stored' AS rate_source FROM rates
               UNION ALL SELECT *, 'document' FROM q ANTI JOIN rates USING (month, currency)),
     held AS (SELECT strftime(strptime(month || '-01', '%Y-%m-%d') + to_months(CAST(k AS INTEGER)), '%Y-%m') AS held,
                     currency, rate, month AS rate_month, rate_source
              FROM known, range(0, 4) AS r(k) WHERE currency <> 'RUR'
              QUALIFY row_number() OVER (PARTITION BY held, currency ORDER BY k) = 1),
     priced AS (SELECT p.*, CASE WHEN isnan(salary_from) THEN NULL ELSE salary_from END AS lo,
                       CASE WHEN isnan(salary_to) THEN NULL ELSE salary_to END AS hi,
                       CASE WHEN salary_currency = 'RUR' THEN CAST(1 AS DOUBLE) ELSE h.rate END AS rate, rate_month, rate_source
                FROM postings p LEFT JOIN held h ON h.held = left(published_at, 7) AND h.currency = salary_currency)
SELECT vacancy_id, name, {FRAME_SALARY_SQL} AS salary, area_name, published_at, rate_month, rate_source FROM priced
"""


def harvest_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time that no harvest run has covered completely, and how often they were asked for."""
    parsed = parse_pages(inputs.pages(spark, tables_dir), *harvest.PAGE_COLUMNS)
    return coverage.coverage_gaps(harvest.page_keys(parsed))


HARVEST_COVERAGE_GAPS_SQL = f"""
WITH w AS (SELECT run_id, slice_no, max(date_from) AS a, min(date_to) AS b FROM api_pages GROUP BY run_id, slice_no HAVING b > a),
     c AS (SELECT a, b FROM w ANTI JOIN ({MISSING_HARVEST_PAGES_SQL}) USING (run_id, slice_no)),
     e AS (SELECT * FROM c UNION ALL SELECT min(date_from), min(date_from) FROM api_pages
           UNION ALL SELECT max(date_to), max(date_to) FROM api_pages),
     g AS (SELECT a AS gap_to, max(b) OVER (ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_from FROM e)
SELECT gap_from, gap_to, (SELECT count(*) FROM w WHERE w.a < gap_to AND w.b > gap_from) AS attempts
FROM g WHERE gap_to > gap_from
"""


def mistyped_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary bounds that are probably mistyped, such as a thousand times too big."""
    return outliers.mistyped_bounds(inputs.postings(spark, tables_dir, *LATEST_COLUMNS))


MISTYPED_SALARIES_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM postings),
     v AS (SELECT vacancy_id, loaded_at, salary_currency, {YEAR_SQL} AS year, bound, value
           FROM p, LATERAL (VALUES ('salary_from', salary_from), ('salary_to', salary_to)) b(bound, value)
           WHERE value > 0 AND NOT isnan(value) AND salary_currency IS NOT NULL),
     x AS (SELECT *, ln(value) AS x, median(ln(value)) OVER (PARTITION BY year, salary_currency) AS centre FROM v WHERE year IS NOT NULL),
     s AS (SELECT *, median(abs(x - centre)) OVER (PARTITION BY year, salary_currency) AS spread FROM x)
SELECT vacancy_id, loaded_at, bound, value, value / exp(centre) AS ratio
FROM s WHERE abs(x - centre) > 5 * spread AND abs(x - centre) > ln(10)
"""
