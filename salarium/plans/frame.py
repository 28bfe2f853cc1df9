"""Jobs of the frame profile: postings converted at monthly stored rates.

Every job reads the postings once, joins the broadcast rate lookup and
aggregates; the rate table is checked for conflicting values first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.functions import matching
from salarium.operators import bundle, city_stats, rates, spread, vacancy_rows, year_stats
from salarium.plans import inputs
from salarium.plans.postings import YEAR_SQL
from salarium.settings import DEFAULT_PATTERN, DEFAULT_REGION, TOP_K
from salarium.sources.csv_files import read_csv_text, write_csv
from salarium.workspace import checkpointed, new_dir

# Stored rates as (month, currency, rate): null cells dropped, identical
# repeats collapsed.
RATES_CTE_SQL = """
rates AS (
  SELECT month, currency, max(rate) AS rate FROM (
    SELECT date AS month, 'USD' AS currency, CAST(USD AS DOUBLE) AS rate FROM currency_rates
    UNION ALL SELECT date, 'EUR', CAST(EUR AS DOUBLE) FROM currency_rates
    UNION ALL SELECT date, 'KZT', CAST(KZT AS DOUBLE) FROM currency_rates
    UNION ALL SELECT date, 'UAH', CAST(UAH AS DOUBLE) FROM currency_rates
    UNION ALL SELECT date, 'BYR', CAST(BYR AS DOUBLE) FROM currency_rates)
  WHERE rate IS NOT NULL GROUP BY month, currency)"""

# Postings with NaN bounds nulled, the month key and the month's rate.
PRICED_CTE_SQL = """
priced AS (
  SELECT p.*, left(p.published_at, 7) AS month,
         CASE WHEN isnan(p.salary_from) THEN NULL ELSE p.salary_from END AS lo,
         CASE WHEN isnan(p.salary_to) THEN NULL ELSE p.salary_to END AS hi,
         CASE WHEN p.salary_currency = 'RUR' THEN CAST(1 AS DOUBLE) ELSE r.rate END AS rate
  FROM postings p
  LEFT JOIN rates r ON r.month = left(p.published_at, 7) AND r.currency = p.salary_currency)"""

FRAME_SALARY_SQL = """
CASE WHEN rate IS NULL THEN NULL
     WHEN lo IS NOT NULL AND hi IS NOT NULL THEN CAST(floor(rate * (lo + hi) / 2) AS BIGINT)
     ELSE CAST(trunc(rate * coalesce(lo, hi)) AS BIGINT) END"""

# Frame rows: name, salary, city, year and the default pattern match.
FRAME_ROWS_SQL = f"""
WITH {RATES_CTE_SQL}, {PRICED_CTE_SQL}
SELECT name, {FRAME_SALARY_SQL} AS salary, area_name, published_at, vacancy_id, salary_currency,
       month, rate, {YEAR_SQL} AS year,
       coalesce(regexp_matches(lower(name), lower('{DEFAULT_PATTERN}')), false) AS m
FROM priced"""


def _frame_rows(
    spark: SparkSession, tables_dir: str, region: str | None = None, pattern: str | None = None
) -> DataFrame:
    """Frame rows, optionally only those of one region or whose title
    matches a pattern; the filters run before any rate is looked up."""
    only = None if region is None else matching.in_region(F.col("area_name"), region)
    if pattern is not None:
        title = matching.match_regex(F.col("name"), pattern)
        only = title if only is None else only & title
    p = inputs.postings(spark, tables_dir, *inputs.POSTING_FIELDS, where=only)
    return vacancy_rows.frame_rows(p, inputs.rate_lookup(spark, tables_dir))


def normalise_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rouble salary per posting at its month's rate, also written as CSV."""
    p = inputs.postings(spark, tables_dir, *inputs.POSTING_FIELDS)
    out = checkpointed(vacancy_rows.normalised_postings(p, inputs.rate_lookup(spark, tables_dir)))
    write_csv(out, new_dir(spark, "normalised_postings"), overwrite=True)
    return out


NORMALISE_POSTINGS_SQL = f"SELECT name, salary, area_name, published_at FROM ({FRAME_ROWS_SQL})"


def monthly_rate_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting with its currency's rate in its publication month."""
    p = inputs.postings(spark, tables_dir, "vacancy_id", "salary_currency", "published_at")
    priced = rates.attach_monthly_rate(p, inputs.rate_lookup(spark, tables_dir))
    return priced.select("vacancy_id", "salary_currency", "month", "rate")


MONTHLY_RATE_JOIN_SQL = f"SELECT vacancy_id, salary_currency, month, rate FROM ({FRAME_ROWS_SQL})"


def salary_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame rouble salary of each posting."""
    p = inputs.postings(spark, tables_dir, "vacancy_id", *inputs.POSTING_FIELDS)
    out = vacancy_rows.normalised_postings(p, inputs.rate_lookup(spark, tables_dir), "vacancy_id")
    return out.select("vacancy_id", "salary")


SALARY_FRAME_SQL = f"SELECT vacancy_id, salary FROM ({FRAME_ROWS_SQL})"


def rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months and currencies where postings need a rate the rate table lacks."""
    p = inputs.postings(spark, tables_dir, "salary_from", "salary_to", "salary_currency", "published_at")
    return rates.rate_gaps(p, inputs.rate_lookup(spark, tables_dir))


RATE_GAPS_SQL = f"""
WITH {RATES_CTE_SQL}, {PRICED_CTE_SQL}
SELECT month, salary_currency AS currency, count(*) AS n FROM priced
WHERE salary_currency IS NOT NULL AND salary_currency <> 'RUR'
  AND (lo IS NOT NULL OR hi IS NOT NULL) AND rate IS NULL
GROUP BY month, salary_currency
"""


def salary_by_year_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per year with null salaries counted as zero."""
    return year_stats.salary_by_year(_frame_rows(spark, tables_dir))


SALARY_BY_YEAR_FRAME_SQL = f"""
SELECT year, CAST(floor(coalesce(sum(salary), 0) / count(*)) AS BIGINT) AS avg_salary
FROM ({FRAME_ROWS_SQL}) WHERE year IS NOT NULL GROUP BY year
"""


def profession_by_year_frame(
    spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Mean salary and count per year of postings matching the pattern."""
    rows = _frame_rows(spark, tables_dir)
    return year_stats.profession_by_year(rows, matching.match_regex(F.col("name"), pattern))


PROFESSION_BY_YEAR_FRAME_SQL = f"""
SELECT year, CAST(floor(coalesce(sum(salary), 0) / count(*)) AS BIGINT) AS avg_salary, count(*) AS n
FROM ({FRAME_ROWS_SQL}) WHERE year IS NOT NULL AND m GROUP BY year
"""


def frame_year_report(
    spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN, region: str | None = None
) -> DataFrame:
    """Yearly mean salary and counts, overall and for a profession pattern;
    with ``region``, over the postings of that city alone."""
    rows = _frame_rows(spark, tables_dir, region)
    return year_stats.year_report(rows, matching.match_regex(F.col("name"), pattern))


FRAME_YEAR_REPORT_SQL = f"""
SELECT year,
       CAST(floor(coalesce(sum(salary), 0) / count(*)) AS BIGINT) AS avg_salary,
       CASE WHEN count_if(m) > 0
            THEN CAST(floor(coalesce(sum(salary) FILTER (WHERE m), 0) / count_if(m)) AS BIGINT)
            ELSE 0 END AS prof_avg_salary,
       count(*) AS vacancies, count_if(m) AS prof_vacancies
FROM ({FRAME_ROWS_SQL}) WHERE year IS NOT NULL GROUP BY year
"""


def region_year_report(
    spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN, region: str = DEFAULT_REGION
) -> DataFrame:
    """The yearly sheet of ``frame_year_report`` for one region: postings
    whose city is ``region`` (case and surrounding spaces ignored), overall
    and for the profession pattern.  Years without a posting in the region
    give no row.  The city filter runs before the rate join, so only the
    region's postings are priced."""
    return frame_year_report(spark, tables_dir, pattern, region)


REGION_YEAR_REPORT_SQL = f"""
SELECT year,
       CAST(floor(coalesce(sum(salary), 0) / count(*)) AS BIGINT) AS avg_salary,
       CASE WHEN count_if(m) > 0
            THEN CAST(floor(coalesce(sum(salary) FILTER (WHERE m), 0) / count_if(m)) AS BIGINT)
            ELSE 0 END AS prof_avg_salary,
       count(*) AS vacancies, count_if(m) AS prof_vacancies
FROM ({FRAME_ROWS_SQL})
WHERE year IS NOT NULL AND lower(trim(area_name)) = lower(trim('{DEFAULT_REGION}'))
GROUP BY year
"""


def salary_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per city, null salaries diluting the mean."""
    return city_stats.salary_by_city(_frame_rows(spark, tables_dir))


_FRAME_CITY_SUMS_SQL = f"""
SELECT area_name, count(*) AS n, CAST(floor(coalesce(sum(salary), 0) / count(*)) AS BIGINT) AS avg_salary,
       sum(count(*)) OVER () AS total
FROM ({FRAME_ROWS_SQL}) WHERE area_name IS NOT NULL GROUP BY area_name
"""

SALARY_BY_CITY_SQL = f"SELECT area_name, avg_salary FROM ({_FRAME_CITY_SUMS_SQL})"


def top_salary_cities_frame(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Ten best-paying cities above one percent of postings with a city."""
    return city_stats.top_salary_frame(_frame_rows(spark, tables_dir), k)


TOP_SALARY_CITIES_FRAME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_salary DESC, area_name) AS INTEGER) AS rank, area_name, avg_salary
FROM ({_FRAME_CITY_SUMS_SQL}) WHERE n * 100 > total ORDER BY avg_salary DESC, area_name LIMIT {TOP_K}
"""


def frame_city_report(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Ten best-paying and ten largest cities, side by side."""
    cities = checkpointed(city_stats.city_sums(_frame_rows(spark, tables_dir)))
    return city_stats.side_by_side(
        city_stats.top_salary_frame_of(cities, k), city_stats.top_share_frame_of(cities, k)
    )


FRAME_CITY_REPORT_SQL = f"""
WITH a AS ({TOP_SALARY_CITIES_FRAME_SQL}),
     c AS (SELECT area_name, n, CAST(n AS DOUBLE) / sum(n) OVER () AS share, sum(n) OVER () AS total
           FROM (SELECT area_name, count(*) AS n FROM postings WHERE area_name IS NOT NULL GROUP BY area_name)),
     b AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, area_name) AS INTEGER) AS rank, area_name, share
           FROM c WHERE n * 100 > total ORDER BY n DESC, area_name LIMIT {TOP_K})
SELECT a.rank, a.area_name AS salary_city, a.avg_salary, b.area_name AS share_city, b.share
FROM a JOIN b ON a.rank = b.rank
"""


def profession_city_report(
    spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN, k: int = TOP_K
) -> DataFrame:
    """The city sheet of ``frame_city_report`` for one profession: ten
    best-paying and ten largest cities among postings whose title matches
    ``pattern``, a city qualifying with more than one percent of those
    postings that have a city."""
    cities = checkpointed(city_stats.city_sums(_frame_rows(spark, tables_dir, pattern=pattern)))
    return city_stats.side_by_side(
        city_stats.top_salary_frame_of(cities, k), city_stats.top_share_frame_of(cities, k)
    )


_PROFESSION_CITY_SUMS_SQL = f"""
SELECT area_name, n, avg_salary, CAST(n AS DOUBLE) / total AS share, total FROM (
  SELECT area_name, count(*) AS n, CAST(floor(coalesce(sum(salary), 0) / count(*)) AS BIGINT) AS avg_salary,
         sum(count(*)) OVER () AS total
  FROM ({FRAME_ROWS_SQL}) WHERE area_name IS NOT NULL AND m GROUP BY area_name)
"""

PROFESSION_CITY_REPORT_SQL = f"""
WITH a AS (SELECT CAST(row_number() OVER (ORDER BY avg_salary DESC, area_name) AS INTEGER) AS rank,
                  area_name, avg_salary
           FROM ({_PROFESSION_CITY_SUMS_SQL}) WHERE n * 100 > total
           ORDER BY avg_salary DESC, area_name LIMIT {TOP_K}),
     b AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, area_name) AS INTEGER) AS rank, area_name, share
           FROM ({_PROFESSION_CITY_SUMS_SQL}) WHERE n * 100 > total
           ORDER BY n DESC, area_name LIMIT {TOP_K})
SELECT a.rank, a.area_name AS salary_city, a.avg_salary, b.area_name AS share_city, b.share
FROM a JOIN b ON a.rank = b.rank
"""


def statistics_bundle(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Year, city and whole-table series of the frame report in one result."""
    rows = _frame_rows(spark, tables_dir)
    return bundle.statistics_bundle(rows, matching.match_regex(F.col("name"), pattern))


STATISTICS_BUNDLE_SQL = f"""
WITH r AS (SELECT * FROM ({FRAME_ROWS_SQL}) WHERE year IS NOT NULL)
SELECT 'year' AS level, year, CAST(NULL AS VARCHAR) AS area_name, count(*) AS n,
       CAST(floor(coalesce(sum(salary), 0) / count(*)) AS BIGINT) AS avg_salary,
       count_if(m) AS prof_n,
       CASE WHEN count_if(m) > 0
            THEN CAST(floor(coalesce(sum(salary) FILTER (WHERE m), 0) / count_if(m)) AS BIGINT)
            ELSE 0 END AS prof_avg_salary
FROM r GROUP BY year
UNION ALL
SELECT 'city', NULL, area_name, count(*), CAST(floor(coalesce(sum(salary), 0) / count(*)) AS BIGINT),
       NULL, NULL
FROM r WHERE area_name IS NOT NULL GROUP BY area_name
UNION ALL
SELECT 'total', NULL, NULL, count(*), CAST(floor(coalesce(sum(salary), 0) / count(*)) AS BIGINT),
       count_if(m),
       CASE WHEN count_if(m) > 0
            THEN CAST(floor(coalesce(sum(salary) FILTER (WHERE m), 0) / count_if(m)) AS BIGINT)
            ELSE 0 END
FROM r
"""


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised postings written to a CSV folder, and that folder read back.

    The folder is created by this run; salary reads back as an integer.
    """
    p = inputs.postings(spark, tables_dir, *inputs.POSTING_FIELDS)
    out = vacancy_rows.normalised_postings(p, inputs.rate_lookup(spark, tables_dir))
    target = new_dir(spark, "csv_sink")
    write_csv(out, target, overwrite=True)
    back = read_csv_text(spark, target)
    return back.select("name", F.col("salary").cast("long").alias("salary"), "area_name", "published_at")


CSV_SINK_SQL = NORMALISE_POSTINGS_SQL


def pay_spread_report(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Quartiles of rouble salaries per year, per city and over all postings,
    and the median of those whose title matches ``pattern``."""
    return spread.pay_spread(_frame_rows(spark, tables_dir), matching.match_regex(F.col("name"), pattern))


PAY_SPREAD_REPORT_SQL = f"""
WITH f AS (SELECT * FROM ({FRAME_ROWS_SQL}) WHERE year IS NOT NULL AND salary IS NOT NULL),
     g AS (SELECT 'year' AS level, year, NULL AS area_name, salary, m FROM f
           UNION ALL SELECT 'city', NULL, area_name, salary, m FROM f WHERE area_name IS NOT NULL
           UNION ALL SELECT 'total', NULL, NULL, salary, m FROM f),
     r AS (SELECT *, row_number() OVER (PARTITION BY level, year, area_name ORDER BY salary) AS i,
                  count(*) OVER (PARTITION BY level, year, area_name) AS n,
                  row_number() OVER (PARTITION BY level, year, area_name, m ORDER BY salary) AS pi,
                  count_if(m) OVER (PARTITION BY level, year, area_name) AS pn FROM g)
SELECT level, year, area_name, count(*) AS n, min(salary) FILTER (WHERE i >= 0.25 * n) AS q1,
       min(salary) FILTER (WHERE i >= 0.5 * n) AS median, min(salary) FILTER (WHERE i >= 0.75 * n) AS q3,
       count_if(m) AS prof_n, min(salary) FILTER (WHERE m AND pi >= 0.5 * pn) AS prof_median
FROM r GROUP BY level, year, area_name
"""
