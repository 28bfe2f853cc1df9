"""Jobs that follow the market: pay over time, how long offers last, and which titles to search for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.functions import matching
from salarium.operators import effects, pay_trends, survival, titles, vacancy_rows
from salarium.operators.history import versions
from salarium.operators.latest import LATEST_COLUMNS, latest_postings
from salarium.plans import inputs
from salarium.plans.current import POSTING_HISTORY_SQL
from salarium.plans.frame import FRAME_ROWS_SQL
from salarium.settings import DEFAULT_PATTERN
from salarium.workspace import checkpointed, new_dir


def rolling_pay_quartiles(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Quartiles of pay over the ``months`` months up to each month, per city
    and overall.  One summary per month and city is stored first; the windows
    are answered from these alone."""
    path = new_dir(spark, "monthly_pay_summaries")
    rows = vacancy_rows.normalised_postings(inputs.postings(spark, tables_dir, *inputs.POSTING_FIELDS), inputs.rate_lookup(spark, tables_dir))
    pay_trends.monthly_summaries(rows).write.parquet(path)
    return pay_trends.rolling_quartiles(spark.read.parquet(path), months)


def constant_mix_salary_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly pay for the same title in the same city, as a chained index."""
    postings = inputs.postings(spark, tables_dir, *inputs.POSTING_FIELDS)
    return pay_trends.constant_mix_index(vacancy_rows.frame_rows(postings, inputs.rate_lookup(spark, tables_dir)))


_SPACE_SQL = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]+"

CONSTANT_MIX_SALARY_INDEX_SQL = f"""
WITH c AS (SELECT year, area_name, count(*) AS n, avg(ln(salary)) AS pay,
                  regexp_replace(regexp_replace(lower(name), '^{_SPACE_SQL}|{_SPACE_SQL}$', '', 'g'), '{_SPACE_SQL}', ' ', 'g') AS title
           FROM ({FRAME_ROWS_SQL})
           WHERE year IS NOT NULL AND salary > 0 AND name IS NOT NULL AND area_name IS NOT NULL GROUP BY ALL),
     y AS (SELECT year, lag(year) OVER (ORDER BY year) AS before FROM (SELECT DISTINCT year FROM c)),
     l AS (SELECT y.year, count(b.n) AS cells, sum(least(a.n, b.n) * (a.pay - b.pay)) / sum(least(a.n, b.n)) FILTER (WHERE b.n > 0) AS rise
           FROM y JOIN c a USING (year) LEFT JOIN c b ON b.year = y.before AND b.area_name = a.area_name AND b.title = a.title
           GROUP BY y.year),
     k AS (SELECT *, count_if(cells = 0) OVER (ORDER BY year) AS chain FROM l)
SELECT year, first(year) OVER w AS base_year, cells, 100 * exp(sum(coalesce(rise, 0)) OVER w) AS index
FROM k WINDOW w AS (PARTITION BY chain ORDER BY year)
"""


def offer_change_curve(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Share of offers that stay unchanged longer than each number of days,
    overall and for titles matching the pattern."""
    postings = inputs.postings(spark, tables_dir, *LATEST_COLUMNS)
    last = postings.agg(F.max("loaded_at")).first()[0]
    return survival.change_curve(versions(postings), last, matching.match_regex(F.col("name"), pattern))


OFFER_CHANGE_CURVE_SQL = f"""
WITH v AS (SELECT valid_to IS NOT NULL AS changed,
                  coalesce(regexp_matches(lower(name), lower('{DEFAULT_PATTERN}')), false) AS m,
                  CAST((epoch_us(coalesce(valid_to, (SELECT max(loaded_at) FROM postings))) - epoch_us(valid_from)) // 86400000000 AS INTEGER) AS day
           FROM ({POSTING_HISTORY_SQL})),
     d AS (SELECT day, count(*) AS n, count_if(changed) AS changes, count_if(m) AS pn, count_if(changed AND m) AS pc FROM v GROUP BY day),
     r AS (SELECT *, sum(n) OVER w AS at_risk, sum(pn) OVER w AS prof_at_risk FROM d WINDOW w AS (ORDER BY day DESC)),
     u AS (SELECT *, product(1 - changes / at_risk) OVER (ORDER BY day) AS unchanged,
                  product(CASE WHEN prof_at_risk > 0 THEN 1 - pc / prof_at_risk ELSE 1 END) OVER (ORDER BY day) AS prof_unchanged FROM r)
SELECT day, CAST(at_risk AS BIGINT) AS at_risk, changes, unchanged, CAST(prof_at_risk AS BIGINT) AS prof_at_risk, pc AS prof_changes, prof_unchanged
FROM u WHERE changes > 0
"""


def profession_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title that occurs, as a search term: the postings it finds and what they pay."""
    postings = inputs.postings(spark, tables_dir, *inputs.POSTING_FIELDS)
    return titles.title_directory(vacancy_rows.frame_rows(postings, inputs.rate_lookup(spark, tables_dir)))


PROFESSION_DIRECTORY_SQL = f"""
WITH p AS (SELECT name, count(*) AS n, coalesce(sum(salary), 0) AS pay,
                  regexp_replace(name, '^{_SPACE_SQL}|{_SPACE_SQL}$', '', 'g') AS term
           FROM ({FRAME_ROWS_SQL}) WHERE name IS NOT NULL GROUP BY name),
     t AS (SELECT term, CAST(sum(n) AS BIGINT) AS titled FROM p WHERE term <> '' GROUP BY term)
SELECT t.term, titled, CAST(sum(n) AS BIGINT) AS vacancies, CAST(sum(pay) // sum(n) AS BIGINT) AS avg_salary
FROM t JOIN p ON contains(p.name, t.term) GROUP BY t.term, titled
"""


def skill_pay_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each skill adds to pay among rows alike in year, city, experience
    and their other skills: 1.1 means ten percent more."""
    rows = vacancy_rows.strict_rows(inputs.cells(spark, tables_dir), "key_skills", "experience_id").where("salary > 0")
    skills = F.array_distinct(F.filter(F.split("key_skills", "\n"), lambda line: line != ""))
    listed = checkpointed(rows.select("year", "area_name", "experience_id", skills.alias("skills"), F.col("salary").alias("pay")))
    counts = listed.select(F.explode("skills").alias("skill")).groupBy("skill").agg(F.count("*").alias("n"))
    if listed.isEmpty():
        return counts.withColumn("pay_factor", F.lit(0.0))
    others = F.array(*(effects.trait(c, F.col(c)) for c in ("year", "area_name", "experience_id")))
    model = effects.fit_pay(listed.select(F.concat(others, F.transform("skills", lambda s: effects.trait("skill", s))).alias("traits"), "pay"))
    factors = spark.createDataFrame(model.factors(), "trait string, pay_factor double")
    return counts.withColumn("trait", effects.trait("skill", F.col("skill"))).join(factors, "trait").select("skill", "n", "pay_factor")


def unstated_salary_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected pay of current vacancies that state none, from their title,
    city and year.  Every tenth vacancy is held out of the learning and
    estimated as well; how far these estimates are off is written beside that
    of a plain guess."""
    current = latest_postings(inputs.postings(spark, tables_dir, *LATEST_COLUMNS))
    priced = checkpointed(vacancy_rows.normalised_postings(current, inputs.rate_lookup(spark, tables_dir), "vacancy_id"))
    held_out = F.pmod("vacancy_id", F.lit(10)) == 0
    learned = priced.where((F.col("salary") > 0) & ~held_out)
    model = effects.fit_pay(learned.select(effects.posting_traits().alias("traits"), F.col("salary").alias("pay")))
    wanted = priced.where(F.col("salary").isNull() | ((F.col("salary") > 0) & held_out))
    expected = model.expected_pay(wanted.withColumn("traits", effects.posting_traits()))
    estimates = expected.select("vacancy_id", "name", "salary", F.greatest(F.round("expected"), F.lit(1)).cast("long").alias("estimate"))
    effects.estimate_errors(estimates, learned).write.parquet(new_dir(spark, "salary_estimate_errors"))
    return estimates.drop("name")
