"""Jobs of the database path: postings stored with single-precision money
and month keys, then reported with database rounding rules.

The reports compute the stored rows in the same plan as their aggregate
rather than re-reading a stored copy; ``load_vacancies_store`` and
``table_query`` show the stored table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.functions import dates, formatting, matching
from salarium.operators import city_stats, vacancy_rows, year_stats
from salarium.plans import inputs
from salarium.plans.frame import PRICED_CTE_SQL, RATES_CTE_SQL
from salarium.settings import DEFAULT_TERM, FIRST_YEAR, LAST_YEAR, TOP_K
from salarium.sources import store
from salarium.sources.tables import read_table
from salarium.workspace import new_dir

STORED_SCHEMA = "name string, salary bigint, area_name string, published_at string, year int"


def _single(x: str) -> str:
    return f"CAST(CAST({x} AS FLOAT) AS DOUBLE)"


# Rows of the stored vacancies table.
STORED_ROWS_SQL = f"""
WITH {RATES_CTE_SQL}, {PRICED_CTE_SQL}
SELECT vacancy_id, name,
       CAST(trunc({_single(f"coalesce(({_single('lo')} + {_single('hi')}) / 2, {_single('lo')}, {_single('hi')})")}
                  * {_single('rate')}) AS BIGINT) AS salary,
       area_name, left(published_at, 7) AS published_at,
       CASE WHEN regexp_full_match(left(published_at, 4), '[0-9]{{4}}')
            THEN CAST(left(published_at, 4) AS INTEGER) END AS year
FROM priced"""

_MONTH_YEAR_SQL = (
    "CASE WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}') "
    "THEN strftime(try_strptime(published_at || '-01', '%Y-%m-%d'), '%Y') END"
)

# Stored rows with the year text read from the stored month.
REPORT_ROWS_SQL = f"SELECT name, salary, area_name, published_at, {_MONTH_YEAR_SQL} AS year_text FROM ({STORED_ROWS_SQL})"


def _stored(spark: SparkSession, tables_dir: str, *keep: str, region: str | None = None) -> DataFrame:
    only = None if region is None else matching.in_region(F.col("area_name"), region)
    p = inputs.postings(spark, tables_dir, *keep, *inputs.POSTING_FIELDS, where=only)
    lookup = inputs.rate_lookup(spark, tables_dir)
    if keep:
        priced = vacancy_rows.priced_postings(p, lookup)
        return priced.select(*keep, vacancy_rows.sql_salary().alias("salary"))
    return vacancy_rows.stored_vacancies(p, lookup)


def _report_rows(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    return vacancy_rows.with_month_year(_stored(spark, tables_dir, region=region))


def salary_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database-path rouble salary of each posting."""
    return _stored(spark, tables_dir, "vacancy_id")


SALARY_SQL_SQL = f"SELECT vacancy_id, salary FROM ({STORED_ROWS_SQL})"


def load_vacancies_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the converted postings, partitioned by year, replacing the
    stored table; returns the stored table."""
    path = new_dir(spark, "vacancies")
    store.replace_table(_stored(spark, tables_dir), path, partition_by=("year",))
    return store.read_stored(spark, path, STORED_SCHEMA).select(*STORED_SCHEMA_COLUMNS)


STORED_SCHEMA_COLUMNS = ("name", "salary", "area_name", "published_at", "year")

LOAD_VACANCIES_STORE_SQL = f"SELECT name, salary, area_name, published_at, year FROM ({STORED_ROWS_SQL})"


def load_rates_store(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """Append the wide monthly rate table ``k`` times to a new stored table,
    values as single precision; returns the stored table."""
    wide = read_table(spark, tables_dir, "currency_rates")
    codes = [c for c in wide.columns if c != "date"]
    rows = wide.select("date", *(F.col(c).cast("float").alias(c) for c in codes))
    path = new_dir(spark, "currency_rates")
    for _ in range(k):
        store.append_table(rows, path)
    return spark.read.parquet(path).select("date", *codes)


LOAD_RATES_STORE_SQL = """
SELECT date, CAST(USD AS FLOAT) AS USD, CAST(EUR AS FLOAT) AS EUR, CAST(KZT AS FLOAT) AS KZT,
       CAST(UAH AS FLOAT) AS UAH, CAST(BYR AS FLOAT) AS BYR FROM currency_rates
"""

# The parameterised query over the stored table.  The year bounds only let
# the scan skip year partitions; the month bounds decide.
TITLE_IN_MONTHS_SQL = """
SELECT name, salary, area_name, published_at, year FROM vacancies
WHERE published_at BETWEEN :lo AND :hi AND name = :title
  AND year BETWEEN :year_lo AND :year_hi
"""


def table_query(
    spark: SparkSession,
    tables_dir: str,
    lo: str = "2019-01",
    hi: str = "2019-12",
    title: str = DEFAULT_TERM,
    path: str | None = None,
) -> DataFrame:
    """Stored rows of one exact title within a month range, by bound SQL.

    ``path`` is where a vacancies table is stored already; without it one is
    stored first.
    """
    if path is None:
        path = new_dir(spark, "vacancies")
        store.replace_table(_stored(spark, tables_dir), path, partition_by=("year",))
    stored = store.read_stored(spark, path, STORED_SCHEMA)
    args = {"lo": lo, "hi": hi, "title": title}
    if lo[:4].isdigit() and hi[:4].isdigit():
        args |= {"year_lo": int(lo[:4]), "year_hi": int(hi[:4])}
        text = TITLE_IN_MONTHS_SQL
    else:
        text = TITLE_IN_MONTHS_SQL.replace("AND year BETWEEN :year_lo AND :year_hi", "")
    return store.run_query(spark, text, {"vacancies": stored}, args)


TABLE_QUERY_SQL = f"""
SELECT * FROM ({LOAD_VACANCIES_STORE_SQL})
WHERE published_at BETWEEN '2019-01' AND '2019-12' AND name = '{DEFAULT_TERM}'
"""


def sql_year_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly rounded mean and count of salaried postings."""
    stats = year_stats.rounded_year_stats(_report_rows(spark, tables_dir))
    return stats.select("year", F.col("mean").cast("long").alias("mean"), "count")


SQL_YEAR_REPORT_SQL = f"""
SELECT CAST(year_text AS INTEGER) AS year, CAST(round(avg(salary)) AS BIGINT) AS mean, count(salary) AS count
FROM ({REPORT_ROWS_SQL}) WHERE year_text IS NOT NULL GROUP BY year_text
"""


def year_stats_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count of salaries per year, year as text, mean as double."""
    rows = _stored(spark, tables_dir).withColumn("year", dates.year_of_month(F.col("published_at")))
    return year_stats.rounded_year_stats(rows)


YEAR_STATS_SQL_SQL = f"""
SELECT year_text AS year, round(avg(salary)) AS mean, count(salary) AS count
FROM ({REPORT_ROWS_SQL}) WHERE year_text IS NOT NULL GROUP BY year_text
"""


def _profession_stats(spark: SparkSession, tables_dir: str, term: str, region: str | None = None) -> DataFrame:
    rows = _report_rows(spark, tables_dir, region).where(matching.match_suffix(F.col("name"), term))
    stats = year_stats.rounded_year_stats(rows)
    return stats.select("year", F.col("mean").cast("long").alias("mean"), "count")


def sql_profession_report(
    spark: SparkSession,
    tables_dir: str,
    term: str = DEFAULT_TERM,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    region: str | None = None,
) -> DataFrame:
    """Yearly rounded mean and count of salaried postings whose title ends
    like ``term``, zero-filled over ``first``..``last``; with ``region``,
    over the postings of that city alone."""
    stats = _profession_stats(spark, tables_dir, term, region)
    return year_stats.fill_years(spark, stats, first, last)


SQL_PROFESSION_REPORT_SQL = f"""
WITH s AS (
  SELECT CAST(year_text AS INTEGER) AS year, CAST(round(avg(salary)) AS BIGINT) AS mean, count(salary) AS count
  FROM ({REPORT_ROWS_SQL})
  WHERE year_text IS NOT NULL
    AND translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        LIKE '%' || translate('{DEFAULT_TERM}', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  GROUP BY year_text)
SELECT * FROM s
UNION ALL
SELECT CAST(y AS INTEGER), 0, 0 FROM range({FIRST_YEAR}, {LAST_YEAR + 1}) t(y)
WHERE CAST(y AS INTEGER) NOT IN (SELECT year FROM s)
"""


def profession_by_year_sql(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Database-path yearly statistics of a title suffix, zero-filled."""
    return sql_profession_report(spark, tables_dir, term)


PROFESSION_BY_YEAR_SQL_SQL = SQL_PROFESSION_REPORT_SQL


def fill_years(
    spark: SparkSession,
    tables_dir: str,
    term: str = DEFAULT_TERM,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """Profession statistics with a zero row for each absent year of the range."""
    return year_stats.fill_years(spark, _profession_stats(spark, tables_dir, term), first, last)


FILL_YEARS_SQL = SQL_PROFESSION_REPORT_SQL


_SQL_CITY_SQL = f"""
SELECT area_name, count(salary) AS k, round(CAST(count(salary) AS DOUBLE) / sum(count(*)) OVER (), 4) AS share
FROM ({STORED_ROWS_SQL}) GROUP BY area_name
"""


def city_share_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salaried postings per city over all postings, four decimals."""
    return city_stats.sql_share(_stored(spark, tables_dir)).select("area_name", "share")


CITY_SHARE_SQL_SQL = f"SELECT area_name, share FROM ({_SQL_CITY_SQL})"


def percent_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database-path city shares as percent text: '45.81%'."""
    shares = city_share_sql(spark, tables_dir)
    return shares.select("area_name", formatting.percent_text(F.col("share")).alias("text"))


PERCENT_TEXT_SQL = f"SELECT area_name, CAST(round(share * 100, 2) AS VARCHAR) || '%' AS text FROM ({CITY_SHARE_SQL_SQL})"


def sql_city_report(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Ten cities with the most salaried postings, share as percent text."""
    return city_stats.top_share_sql(_stored(spark, tables_dir), k)


SQL_CITY_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY k DESC, area_name NULLS LAST) AS INTEGER) AS rank, area_name,
       CAST(round(share * 100, 2) AS VARCHAR) || '%' AS proc
FROM ({_SQL_CITY_SQL}) ORDER BY k DESC, area_name NULLS LAST LIMIT {TOP_K}
"""


def top_share_cities_sql(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The database-path city ranking (same rows as the city report)."""
    return sql_city_report(spark, tables_dir, k)


TOP_SHARE_CITIES_SQL_SQL = SQL_CITY_REPORT_SQL
