"""Jobs over the postings table alone: per-posting keys and matches,
currency and date summaries, and the city shares of the frame report.

Each job takes the session and the folder of landed tables.  The SQL
constants state the same results for DuckDB over the same tables and are
used by the tests as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.functions import dates, formatting, matching, money
from salarium.operators import city_stats, rates, year_stats
from salarium.plans import inputs
from salarium.plans.strict import FIXED_RATE_CASE_SQL, LABEL_CASE_SQL
from salarium.settings import DEFAULT_PATTERN, DEFAULT_TERM, FREQUENT_CURRENCY_THRESHOLD, TOP_K

# Year as written: the first four characters when they are four digits.
YEAR_SQL = (
    "CASE WHEN regexp_full_match(left(published_at, 4), '[0-9]{4}') "
    "THEN CAST(left(published_at, 4) AS INTEGER) END"
)


def _postings_with_year(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    p = inputs.postings(spark, tables_dir, "published_at", *extra)
    return p.withColumn("year", dates.local_year(F.col("published_at")))


def count_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per exact city text, null city as one group."""
    return city_stats.count_by_city(inputs.postings(spark, tables_dir, "area_name"))


COUNT_BY_CITY_SQL = "SELECT area_name, count(*) AS n FROM postings GROUP BY area_name"


def count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per publication year as written."""
    return year_stats.count_by_year(_postings_with_year(spark, tables_dir))


COUNT_BY_YEAR_SQL = f"""
SELECT year, count(*) AS n FROM (SELECT {YEAR_SQL} AS year FROM postings)
WHERE year IS NOT NULL GROUP BY year
"""


def sort_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly posting counts with their rank in ascending year order."""
    return year_stats.sort_by_year(count_by_year(spark, tables_dir))


SORT_BY_YEAR_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS rank, year, n
FROM ({COUNT_BY_YEAR_SQL})
"""


def local_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication year of each posting, read from its local date text."""
    p = inputs.postings(spark, tables_dir, "vacancy_id", "published_at")
    return p.select("vacancy_id", "published_at", dates.local_year(F.col("published_at")).alias("year"))


LOCAL_YEAR_SQL = f"SELECT vacancy_id, published_at, {YEAR_SQL} AS year FROM postings"


def month_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication month key ('YYYY-MM') of each posting."""
    p = inputs.postings(spark, tables_dir, "vacancy_id", "published_at")
    return p.select("vacancy_id", "published_at", dates.month_key(F.col("published_at")).alias("month"))


MONTH_KEY_SQL = "SELECT vacancy_id, published_at, left(published_at, 7) AS month FROM postings"


def year_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year text of each posting's month key; null for an invalid month."""
    p = inputs.postings(spark, tables_dir, "vacancy_id", "published_at")
    m = dates.month_key(F.col("published_at"))
    return p.select("vacancy_id", m.alias("month"), dates.year_of_month(m).alias("year"))


YEAR_OF_MONTH_SQL = """
SELECT vacancy_id, left(published_at, 7) AS month,
       CASE WHEN regexp_full_match(left(published_at, 7), '[0-9]{4}-[0-9]{2}')
            THEN strftime(try_strptime(left(published_at, 7) || '-01', '%Y-%m-%d'), '%Y') END AS year
FROM postings
"""


def match_contains(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Postings whose title contains ``term`` literally, case-sensitive."""
    p = inputs.postings(spark, tables_dir, "vacancy_id", "name")
    return p.where(matching.match_contains(F.col("name"), term))


MATCH_CONTAINS_SQL = f"SELECT vacancy_id, name FROM postings WHERE contains(name, '{DEFAULT_TERM}')"


def match_regex(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Postings whose lower-cased title matches the lower-cased pattern."""
    p = inputs.postings(spark, tables_dir, "vacancy_id", "name")
    return p.where(matching.match_regex(F.col("name"), pattern))


MATCH_REGEX_SQL = f"""
SELECT vacancy_id, name FROM postings WHERE regexp_matches(lower(name), lower('{DEFAULT_PATTERN}'))
"""


def match_suffix(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Postings whose title ends like ``term``, folding only ASCII case."""
    p = inputs.postings(spark, tables_dir, "vacancy_id", "name")
    return p.where(matching.match_suffix(F.col("name"), term))


MATCH_SUFFIX_SQL = f"""
SELECT vacancy_id, name FROM postings
WHERE translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      LIKE '%' || translate('{DEFAULT_TERM}', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""


def currency_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Russian label of each posting's currency from the fixed dictionary."""
    p = inputs.postings(spark, tables_dir, "vacancy_id", "salary_currency")
    return p.select("vacancy_id", "salary_currency", money.currency_label(F.col("salary_currency")).alias("label"))


def fixed_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed roubles-per-unit rate of each posting's currency."""
    p = inputs.postings(spark, tables_dir, "vacancy_id", "salary_currency")
    return p.select("vacancy_id", "salary_currency", money.fixed_rate(F.col("salary_currency")).alias("rate"))


def salary_midpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the salary bounds present on each posting."""
    p = rates.clean_bounds(inputs.postings(spark, tables_dir, "vacancy_id", "salary_from", "salary_to"))
    return p.select(
        "vacancy_id", money.salary_midpoint(F.col("salary_from"), F.col("salary_to")).alias("midpoint")
    )


SALARY_MIDPOINT_SQL = """
SELECT vacancy_id, coalesce((lo + hi) / 2, lo, hi) AS midpoint FROM (
  SELECT vacancy_id,
         CASE WHEN isnan(salary_from) THEN NULL ELSE salary_from END AS lo,
         CASE WHEN isnan(salary_to) THEN NULL ELSE salary_to END AS hi
  FROM postings)
"""


def currency_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per salary currency code."""
    return rates.currency_counts(inputs.postings(spark, tables_dir, "salary_currency"))


CURRENCY_COUNTS_SQL = """
SELECT salary_currency AS currency, count(*) AS n FROM postings
WHERE salary_currency IS NOT NULL GROUP BY salary_currency
"""


def frequent_currencies(
    spark: SparkSession, tables_dir: str, threshold: int = FREQUENT_CURRENCY_THRESHOLD
) -> DataFrame:
    """Foreign currencies used by more than ``threshold`` postings."""
    return rates.frequent_currencies(currency_counts(spark, tables_dir), threshold)


FREQUENT_CURRENCIES_SQL = f"""
SELECT currency FROM ({CURRENCY_COUNTS_SQL})
WHERE currency <> 'RUR' AND n > {FREQUENT_CURRENCY_THRESHOLD}
"""


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last month of the postings by date text."""
    return rates.date_range(inputs.postings(spark, tables_dir, "published_at"))


DATE_RANGE_SQL = """
SELECT substr(lo, 1, 4) AS year_from, substr(lo, 6, 2) AS month_from,
       substr(hi, 1, 4) AS year_to, substr(hi, 6, 2) AS month_to
FROM (SELECT min(published_at) AS lo, max(published_at) AS hi FROM postings
      WHERE published_at IS NOT NULL)
"""


def city_share_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of postings per city among postings that have a city."""
    shares = city_stats.frame_share(inputs.postings(spark, tables_dir, "area_name"))
    return shares.select("area_name", "share")


_FRAME_CITY_SQL = """
SELECT area_name, n, CAST(n AS DOUBLE) / sum(n) OVER () AS share, sum(n) OVER () AS total
FROM (SELECT area_name, count(*) AS n FROM postings WHERE area_name IS NOT NULL GROUP BY area_name)
"""

CITY_SHARE_FRAME_SQL = f"SELECT area_name, share FROM ({_FRAME_CITY_SQL})"


def city_threshold_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities holding strictly more than one percent of postings with a city."""
    shares = city_stats.frame_share(inputs.postings(spark, tables_dir, "area_name"))
    return shares.where(city_stats.frame_qualifies()).select("area_name", "n", "share")


CITY_THRESHOLD_FRAME_SQL = f"SELECT area_name, n, share FROM ({_FRAME_CITY_SQL}) WHERE n * 100 > total"


def top_share_cities_frame(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Ten largest cities above one percent of postings with a city."""
    return city_stats.top_share_frame(inputs.postings(spark, tables_dir, "area_name"), k)


TOP_SHARE_CITIES_FRAME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, area_name) AS INTEGER) AS rank, area_name, share
FROM ({_FRAME_CITY_SQL}) WHERE n * 100 > total ORDER BY n DESC, area_name LIMIT {TOP_K}
"""


def share_with_other(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten city shares plus an 'others' slice, the data of a pie chart."""
    return city_stats.share_with_other(top_share_cities_frame(spark, tables_dir))


SHARE_WITH_OTHER_SQL = f"""
WITH top AS ({TOP_SHARE_CITIES_FRAME_SQL})
SELECT 'Другие' AS label, 1.0 - coalesce(sum(share), 0.0) AS share FROM top
UNION ALL SELECT area_name, share FROM top
"""


def percent_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City shares as report text with a decimal comma: '45,81%'."""
    shares = city_share_frame(spark, tables_dir)
    return shares.select("area_name", formatting.percent_comma(F.col("share")).alias("text"))


PERCENT_COMMA_SQL = f"""
SELECT area_name, replace(printf('%.2f', share * 100), '.', ',') || '%' AS text
FROM ({CITY_SHARE_FRAME_SQL})
"""


def major_city_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings in cities holding more than one percent of postings with a city."""
    p = inputs.postings(spark, tables_dir, "vacancy_id", "area_name")
    return city_stats.major_city_rows(p, "vacancy_id")


MAJOR_CITY_ROWS_SQL = f"""
SELECT vacancy_id, area_name FROM postings
WHERE area_name IN (SELECT area_name FROM ({_FRAME_CITY_SQL}) WHERE n * 100 > total)
"""


CURRENCY_LABEL_SQL = (
    f"SELECT vacancy_id, salary_currency, {LABEL_CASE_SQL.format(c='salary_currency')} AS label FROM postings"
)

FIXED_RATE_SQL = (
    f"SELECT vacancy_id, salary_currency, {FIXED_RATE_CASE_SQL.format(c='salary_currency')} AS rate FROM postings"
)
