"""Jobs of the strict profile: the raw text export, complete rows only,
cleaned cells and fixed currency rates.

The year and city sheets of the strict report are written as CSV when
the whole report runs; the smaller jobs return their series alone.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.functions import matching, text
from salarium.operators import city_stats, vacancy_rows, year_stats
from salarium.plans import inputs
from salarium.settings import DEFAULT_TERM, TOP_K
from salarium.sources.csv_files import write_csv
from salarium.workspace import checkpointed, new_dir

log = logging.getLogger(__name__)

_CELL_TEXT = (
    "name",
    "description",
    "key_skills",
    "experience_id",
    "premium",
    "employer_name",
    "salary_from",
    "salary_to",
    "salary_gross",
    "salary_currency",
    "area_name",
    "published_at",
)

# Unicode white space plus 0x1C-0x1F, spelled out for RE2.
_WS_SQL = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '<[^>\\n]*>', '', 'g')"


def _lines_sql(c: str) -> str:
    return (
        f"list_transform(string_split_regex({_strip_sql(c)}, '\\r?\\n'), "
        f"lambda l: trim(regexp_replace(l, '{_WS_SQL}', ' ', 'g')))"
    )


def _clean_sql(c: str) -> str:
    return f"array_to_string({_lines_sql(c)}, '\n')"


_COMPLETE_SQL = " AND ".join(["line_no IS NOT NULL"] + [f"{c} IS NOT NULL AND {c} <> ''" for c in _CELL_TEXT])

FIXED_RATE_CASE_SQL = """CASE {c}
  WHEN 'AZN' THEN CAST(35.68 AS DOUBLE) WHEN 'BYR' THEN CAST(23.91 AS DOUBLE)
  WHEN 'EUR' THEN CAST(59.90 AS DOUBLE) WHEN 'GEL' THEN CAST(21.74 AS DOUBLE)
  WHEN 'KGS' THEN CAST(0.76 AS DOUBLE) WHEN 'KZT' THEN CAST(0.13 AS DOUBLE)
  WHEN 'RUR' THEN CAST(1 AS DOUBLE) WHEN 'UAH' THEN CAST(1.64 AS DOUBLE)
  WHEN 'USD' THEN CAST(60.66 AS DOUBLE) WHEN 'UZS' THEN CAST(0.0055 AS DOUBLE) END"""

LABEL_CASE_SQL = """CASE {c}
  WHEN 'AZN' THEN 'Манаты' WHEN 'BYR' THEN 'Белорусские рубли' WHEN 'EUR' THEN 'Евро'
  WHEN 'GEL' THEN 'Грузинский лари' WHEN 'KGS' THEN 'Киргизский сом' WHEN 'KZT' THEN 'Тенге'
  WHEN 'RUR' THEN 'Рубли' WHEN 'UAH' THEN 'Гривны' WHEN 'USD' THEN 'Доллары'
  WHEN 'UZS' THEN 'Узбекский сум' END"""


def _double_sql(c: str) -> str:
    x = f"TRY_CAST(trim({c}) AS DOUBLE)"
    return f"CASE WHEN isnan({x}) OR isinf({x}) THEN NULL ELSE {x} END"


# Complete rows, cleaned, typed; rows without salary or year dropped.
STRICT_ROWS_SQL = f"""
SELECT * FROM (
  SELECT line_no, name, area_name, key_skills,
         CAST(floor(({FIXED_RATE_CASE_SQL.format(c='salary_currency')})
                    * ({_double_sql('salary_from')} + {_double_sql('salary_to')}) / 2) AS BIGINT) AS salary,
         CASE WHEN regexp_full_match(left(published_at, 4), '[0-9]{{4}}')
              THEN CAST(left(published_at, 4) AS INTEGER) END AS year
  FROM (SELECT line_no, {", ".join(f"{_clean_sql(c)} AS {c}" for c in _CELL_TEXT)}
        FROM vacancy_cells WHERE {_COMPLETE_SQL}))
WHERE salary IS NOT NULL AND year IS NOT NULL
"""


def _strict_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vacancy_rows.strict_rows(inputs.cells(spark, tables_dir))


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text rows with every cell filled, unchanged."""
    return vacancy_rows.complete_rows(inputs.cells(spark, tables_dir))


COMPLETE_ROWS_SQL = f"SELECT * FROM vacancy_cells WHERE {_COMPLETE_SQL}"


def input_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality summary of the raw text file: rows, complete rows, status."""
    return vacancy_rows.input_check(inputs.cells(spark, tables_dir))


INPUT_CHECK_SQL = f"""
SELECT count(*) AS rows, count_if({_COMPLETE_SQL}) AS complete_rows,
       CASE WHEN count(*) = 0 THEN 'empty' WHEN count_if({_COMPLETE_SQL}) = 0 THEN 'no_complete_rows'
            ELSE 'ok' END AS status
FROM vacancy_cells
"""


def strip_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions with HTML tags removed."""
    c = inputs.cells(spark, tables_dir)
    return c.select("line_no", text.strip_tags(F.col("description")).alias("text"))


STRIP_TAGS_SQL = f"SELECT line_no, {_strip_sql('description')} AS text FROM vacancy_cells"


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions as trimmed, space-collapsed lines."""
    c = inputs.cells(spark, tables_dir)
    return c.select("line_no", text.clean_lines(F.col("description")).alias("lines"))


CLEAN_LINES_SQL = f"SELECT line_no, {_lines_sql('description')} AS lines FROM vacancy_cells"


def clean_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text cell of the raw rows cleaned."""
    return vacancy_rows.clean_columns(inputs.cells(spark, tables_dir))


CLEAN_COLUMNS_SQL = (
    f"SELECT line_no, {', '.join(f'{_clean_sql(c)} AS {c}' for c in _CELL_TEXT)} FROM vacancy_cells"
)


def typed_vacancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows typed: nested salary with currency label, and year."""
    return vacancy_rows.typed_vacancies(inputs.cells(spark, tables_dir))


def salary_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-rate rouble salary of each raw text row."""
    c = inputs.cells(spark, tables_dir)
    return c.select("line_no", vacancy_rows.strict_salary(c).alias("salary"))


SALARY_STRICT_SQL = f"""
SELECT line_no, CAST(floor(({FIXED_RATE_CASE_SQL.format(c='salary_currency')})
       * ({_double_sql('salary_from')} + {_double_sql('salary_to')}) / 2) AS BIGINT) AS salary
FROM vacancy_cells
"""


def _report_years(rows: DataFrame, term: str) -> DataFrame:
    return year_stats.year_report(rows, matching.match_contains(F.col("name"), term))


def _report_cities(rows: DataFrame, k: int) -> DataFrame:
    cities = checkpointed(city_stats.city_sums(rows, drop_null_city=False))
    return city_stats.side_by_side(
        city_stats.top_salary_strict_of(cities, k), city_stats.top_share_strict_of(cities, k)
    )


def report_summary(rows: DataFrame, term: str) -> DataFrame:
    """Counts and salary sums per (year, city), overall and for rows whose
    title holds ``term``: everything both sheets of the report need, in a
    table of at most years x cities rows."""
    m = matching.match_contains(F.col("name"), term)
    return rows.groupBy("year", "area_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("salary").alias("s"),
        F.count_if(m).alias("pn"),
        F.sum(F.when(m, F.col("salary"))).alias("ps"),
    )


def years_of(summary: DataFrame) -> DataFrame:
    """The year sheet from ``report_summary``."""
    per_year = summary.groupBy("year").agg(
        F.sum("n").alias("vacancies"), F.sum("s").alias("_s"),
        F.sum("pn").alias("prof_vacancies"), F.sum("ps").alias("_ps"),
    )
    return per_year.select(
        "year",
        year_stats.floored_mean(F.col("_s"), F.col("vacancies")).alias("avg_salary"),
        year_stats.floored_mean(F.col("_ps"), F.col("prof_vacancies")).alias("prof_avg_salary"),
        "vacancies",
        "prof_vacancies",
    )


def cities_of(summary: DataFrame, k: int = TOP_K) -> DataFrame:
    """The city sheet from ``report_summary``."""
    cities = summary.groupBy("area_name").agg(F.sum("n").alias("n"), F.sum("s").alias("_sum"))
    return city_stats.side_by_side(
        city_stats.top_salary_strict_of(cities, k), city_stats.top_share_strict_of(cities, k)
    )


def strict_report_years(
    spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, k: int = TOP_K
) -> DataFrame:
    """The whole strict report.

    Checks the input first (an empty file or one without complete rows is
    logged and recorded next to the sheets, and yields an empty report),
    then writes the input status, the year sheet and the city sheet as CSV.
    Returns the year sheet.  The text rows are read and cleaned once, into
    a small per (year, city) summary that both sheets are cut from.
    """
    cells = inputs.cells(spark, tables_dir)
    check = checkpointed(vacancy_rows.input_check(cells))
    status = check.first()["status"]
    if status != "ok":
        log.warning("strict report input: %s", status)
    summary = checkpointed(report_summary(vacancy_rows.strict_rows(cells), term))
    out = new_dir(spark, "strict_report")
    write_csv(check, f"{out}/input_status", overwrite=True)
    years = years_of(summary)
    write_csv(years.orderBy("year"), f"{out}/years", overwrite=True)
    write_csv(cities_of(summary, k).orderBy("rank"), f"{out}/cities", overwrite=True)
    return years


STRICT_REPORT_YEARS_SQL = f"""
WITH r AS ({STRICT_ROWS_SQL}), t AS (SELECT *, contains(name, '{DEFAULT_TERM}') AS m FROM r)
SELECT year, CAST(floor(sum(salary) / count(*)) AS BIGINT) AS avg_salary,
       CASE WHEN count_if(m) > 0 THEN CAST(floor(sum(salary) FILTER (WHERE m) / count_if(m)) AS BIGINT)
            ELSE 0 END AS prof_avg_salary,
       count(*) AS vacancies, count_if(m) AS prof_vacancies
FROM t GROUP BY year
"""


def salary_by_year_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fixed-rate salary per year over complete text rows."""
    return year_stats.salary_by_year(_strict_rows(spark, tables_dir))


SALARY_BY_YEAR_STRICT_SQL = f"""
SELECT year, CAST(floor(sum(salary) / count(*)) AS BIGINT) AS avg_salary FROM ({STRICT_ROWS_SQL}) GROUP BY year
"""


def fill_empty_profession(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Yearly profession statistics, or zeros for every year when nothing matches."""
    rows = _strict_rows(spark, tables_dir)
    return year_stats.profession_or_zeros(rows, matching.match_contains(F.col("name"), term))


FILL_EMPTY_PROFESSION_SQL = f"""
WITH y AS (SELECT year, count_if(contains(name, '{DEFAULT_TERM}')) AS n,
                  sum(salary) FILTER (WHERE contains(name, '{DEFAULT_TERM}')) AS s
           FROM ({STRICT_ROWS_SQL}) GROUP BY year)
SELECT year, CASE WHEN n > 0 THEN CAST(floor(s / n) AS BIGINT) ELSE 0 END AS avg_salary, n
FROM y WHERE n > 0 OR (SELECT sum(n) FROM y) = 0
"""


def profession_by_year_strict(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Yearly mean salary and count of rows whose cleaned title holds ``term``."""
    return fill_empty_profession(spark, tables_dir, term)


PROFESSION_BY_YEAR_STRICT_SQL = FILL_EMPTY_PROFESSION_SQL


def profession_total(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Number of strict rows whose cleaned title holds ``term``."""
    rows = _strict_rows(spark, tables_dir)
    return year_stats.matched_total(rows, matching.match_contains(F.col("name"), term))


PROFESSION_TOTAL_SQL = f"SELECT count_if(contains(name, '{DEFAULT_TERM}')) AS n FROM ({STRICT_ROWS_SQL})"


_STRICT_CITY_SQL = f"""
SELECT area_name, n, s, total, round_even(CAST(n AS DOUBLE) / total, 4) AS share FROM (
  SELECT area_name, count(*) AS n, sum(salary) AS s, sum(count(*)) OVER () AS total
  FROM ({STRICT_ROWS_SQL}) GROUP BY area_name)
"""


def city_share_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of strict rows per city, rounded half to even at four decimals."""
    return city_stats.strict_share(_strict_rows(spark, tables_dir)).select("area_name", "share")


CITY_SHARE_STRICT_SQL = f"SELECT area_name, share FROM ({_STRICT_CITY_SQL})"


def city_threshold_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities with at least floor(total / 100) strict rows."""
    cities = city_stats.strict_share(_strict_rows(spark, tables_dir))
    return cities.where(city_stats.strict_qualifies()).select("area_name", "n")


CITY_THRESHOLD_STRICT_SQL = f"SELECT area_name, n FROM ({_STRICT_CITY_SQL}) WHERE n >= floor(total / 100)"


def top_salary_cities_strict(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Ten best-paying qualifying cities by unfloored mean."""
    return city_stats.top_salary_strict(_strict_rows(spark, tables_dir), k)


TOP_SALARY_CITIES_STRICT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY CAST(s AS DOUBLE) / n DESC, area_name) AS INTEGER) AS rank,
       area_name, CAST(floor(s / n) AS BIGINT) AS avg_salary
FROM ({_STRICT_CITY_SQL}) WHERE n >= floor(total / 100)
ORDER BY CAST(s AS DOUBLE) / n DESC, area_name LIMIT {TOP_K}
"""


def top_share_cities_strict(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Ten largest qualifying cities by rounded share."""
    return city_stats.top_share_strict(_strict_rows(spark, tables_dir), k)


TOP_SHARE_CITIES_STRICT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY share DESC, area_name) AS INTEGER) AS rank, area_name, share
FROM ({_STRICT_CITY_SQL}) WHERE n >= floor(total / 100) ORDER BY share DESC, area_name LIMIT {TOP_K}
"""


def strict_report_cities(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """City sheet of the strict report: best-paying and largest cities side by side."""
    return _report_cities(_strict_rows(spark, tables_dir), k)


STRICT_REPORT_CITIES_SQL = f"""
WITH a AS ({TOP_SALARY_CITIES_STRICT_SQL}), b AS ({TOP_SHARE_CITIES_STRICT_SQL})
SELECT a.rank, a.area_name AS salary_city, a.avg_salary, b.area_name AS share_city, b.share
FROM a JOIN b ON a.rank = b.rank
"""
