"""Further reports of the strict profile: every stored request in one pass,
all series in one result, and the demand for skills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.functions import matching
from salarium.operators import bundle, city_stats, vacancy_rows
from salarium.operators.year_stats import floored_mean
from salarium.plans import inputs
from salarium.plans.strict import (
    STRICT_ROWS_SQL,
    TOP_SALARY_CITIES_STRICT_SQL,
    TOP_SHARE_CITIES_STRICT_SQL,
)
from salarium.settings import DEFAULT_TERM, TOP_K
from salarium.sources.tables import read_table
from salarium.workspace import checkpointed

_REQUEST_OUT = (
    "request_id bigint, year int, avg_salary bigint, prof_avg_salary bigint, vacancies bigint, prof_vacancies bigint"
)


def strict_request_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict year sheets of every stored strict request with a profession.

    The request table is small and of fixed size.  Rows are summed per year
    and title first; each sum then counts once for every wanted term that the
    title holds, and once under no term for the year as a whole.
    """
    wanted = read_table(spark, tables_dir, "report_requests", "request_id", "profession", "profile").where(
        "profile = 'strict' AND profession IS NOT NULL"
    ).collect()
    if not wanted:
        return spark.createDataFrame([], _REQUEST_OUT)
    terms = F.array(*(F.lit(t) for t in sorted({r["profession"] for r in wanted})))
    titles = vacancy_rows.strict_rows(inputs.cells(spark, tables_dir)).groupBy("year", "name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("salary").alias("s")
    )
    held = F.filter(terms, lambda term: matching.match_contains(F.col("name"), term))
    sums = (
        titles.select("year", "n", "s", F.explode(F.concat(F.array(F.lit(None).cast("string")), held)).alias("term"))
        .groupBy("year", "term").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    every = F.col("term").isNull()
    years = sums.groupBy("year").agg(
        F.max(F.when(every, F.struct("n", "s"))).alias("all"),
        F.map_from_entries(F.collect_list(F.when(~every, F.struct("term", F.struct("n", "s"))))).alias("by_term"),
    )
    requests = F.array(*(F.struct(F.lit(r["request_id"]).alias("id"), F.lit(r["profession"]).alias("term")) for r in wanted))
    sheets = years.select("year", "all", "by_term", F.explode(requests).alias("request")).withColumn(
        "found", F.try_element_at("by_term", F.col("request.term"))
    )
    prof_n = F.coalesce("found.n", F.lit(0).cast("long"))
    return sheets.select(
        F.col("request.id").cast("long").alias("request_id"),
        "year",
        floored_mean(F.col("all.s"), F.col("all.n")).alias("avg_salary"),
        floored_mean(F.col("found.s"), prof_n).alias("prof_avg_salary"),
        F.col("all.n").alias("vacancies"),
        prof_n.alias("prof_vacancies"),
    )


STRICT_REQUEST_REPORTS_SQL = f"""
WITH r AS ({STRICT_ROWS_SQL}), q AS (SELECT * FROM report_requests WHERE profile = 'strict' AND profession IS NOT NULL)
SELECT request_id, year, CAST(floor(sum(salary) / count(*)) AS BIGINT) AS avg_salary,
       CASE WHEN count_if(contains(name, profession)) > 0
            THEN CAST(floor(sum(salary) FILTER (WHERE contains(name, profession)) / count_if(contains(name, profession))) AS BIGINT)
            ELSE 0 END AS prof_avg_salary,
       count(*) AS vacancies, count_if(contains(name, profession)) AS prof_vacancies
FROM r CROSS JOIN q GROUP BY request_id, year
"""


def strict_statistics_bundle(
    spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, k: int = TOP_K
) -> DataFrame:
    """All strict series in one result: per year, per city and over all rows,
    cities with their share and their places in the report's two lists."""
    rows = vacancy_rows.strict_rows(inputs.cells(spark, tables_dir))
    pairs = checkpointed(bundle.per_year_and_city(rows, matching.match_contains(F.col("name"), term)))
    cities = checkpointed(pairs.groupBy("area_name").agg(F.sum("n").alias("n"), F.sum("_sum").alias("_sum")))
    place = lambda top, name: F.broadcast(top.select("area_name", F.col("rank").cast("int").alias(name)))
    listed = (
        city_stats.strict_share_of(cities).select("area_name", "share")
        .join(place(city_stats.top_salary_strict_of(cities, k), "salary_rank"), "area_name", "left")
        .join(place(city_stats.top_share_strict_of(cities, k), "share_rank"), "area_name", "left")
    )
    return bundle.levels(pairs).join(listed, "area_name", "left").select(
        "level", "year", "area_name", "n", "avg_salary", "prof_n", "prof_avg_salary", "share", "salary_rank", "share_rank"
    )


STRICT_STATISTICS_BUNDLE_SQL = f"""
WITH r AS (SELECT *, contains(name, '{DEFAULT_TERM}') AS m FROM ({STRICT_ROWS_SQL})),
     a AS ({TOP_SALARY_CITIES_STRICT_SQL}), b AS ({TOP_SHARE_CITIES_STRICT_SQL}),
     g AS (SELECT CASE WHEN grouping(year) = 0 THEN 'year' WHEN grouping(area_name) = 0 THEN 'city' ELSE 'total' END AS level,
                  year, area_name, count(*) AS n, CAST(floor(sum(salary) / count(*)) AS BIGINT) AS avg_salary,
                  count_if(m) AS pn, sum(salary) FILTER (WHERE m) AS ps
           FROM r GROUP BY GROUPING SETS ((year), (area_name), ()))
SELECT level, year, g.area_name, n, g.avg_salary, CASE WHEN level <> 'city' THEN pn END AS prof_n,
       CASE WHEN level <> 'city' THEN CASE WHEN pn > 0 THEN CAST(floor(ps / pn) AS BIGINT) ELSE 0 END END AS prof_avg_salary,
       CASE WHEN level = 'city' THEN round_even(CAST(n AS DOUBLE) / (SELECT count(*) FROM r), 4) END AS share,
       a.rank AS salary_rank, b.rank AS share_rank
FROM g LEFT JOIN a ON a.area_name = g.area_name LEFT JOIN b ON b.area_name = g.area_name
WHERE n > 0
"""


def skill_demand_report(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Rows that list each skill per year and their mean salary, overall and
    for rows whose title holds ``term``; a row counts once for each skill."""
    rows = vacancy_rows.strict_rows(inputs.cells(spark, tables_dir), "key_skills")
    skills = F.array_distinct(F.filter(F.split("key_skills", "\n"), lambda line: line != ""))
    m = matching.match_contains(F.col("name"), term)
    sums = rows.select("year", "salary", m.alias("m"), F.explode(skills).alias("skill")).groupBy("year", "skill").agg(
        F.count(F.lit(1)).alias("n"), F.sum("salary").alias("s"),
        F.count_if("m").alias("prof_n"), F.sum(F.when(F.col("m"), F.col("salary"))).alias("ps"),
    )
    return sums.select(
        "year", "skill", "n", floored_mean(F.col("s"), F.col("n")).alias("avg_salary"),
        "prof_n", floored_mean(F.col("ps"), F.col("prof_n")).alias("prof_avg_salary"),
    )


SKILL_DEMAND_REPORT_SQL = f"""
WITH r AS (SELECT year, salary, contains(name, '{DEFAULT_TERM}') AS m,
                  unnest(list_distinct(list_filter(string_split(key_skills, '\n'), lambda l: l <> ''))) AS skill
           FROM ({STRICT_ROWS_SQL}))
SELECT year, skill, count(*) AS n, CAST(floor(sum(salary) / count(*)) AS BIGINT) AS avg_salary, count_if(m) AS prof_n,
       CASE WHEN count_if(m) > 0 THEN CAST(floor(sum(salary) FILTER (WHERE m) / count_if(m)) AS BIGINT) ELSE 0 END AS prof_avg_salary
FROM r GROUP BY year, skill
"""
