"""Jobs over landed central-bank rate documents.

The documents are parsed where they lie; the resulting rate table is
keyed by (month, currency) and stays small whatever the document count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.functions.money import to_roubles as convert
from salarium.operators import rates
from salarium.plans import inputs
from salarium.settings import FREQUENT_CURRENCY_THRESHOLD, REPORT_CODES
from salarium.sources import rate_docs as docs_source
from salarium.sources import store
from salarium.sources.csv_files import write_csv
from salarium.sources.tables import read_table
from salarium.workspace import new_dir

# Valute entries of every document, read with regular expressions.
VALUTES_SQL = """
WITH v AS (
  SELECT doc_id, month, unnest(regexp_extract_all(body, '<Valute[^>]*>(.*?)</Valute>', 1)) AS x FROM rate_docs)
SELECT doc_id, month,
       regexp_extract(x, '<CharCode>(.*?)</CharCode>', 1) AS currency,
       TRY_CAST(replace(regexp_extract(x, '<Value>(.*?)</Value>', 1), ',', '.') AS DOUBLE) AS value,
       TRY_CAST(replace(regexp_extract(x, '<Nominal>(.*?)</Nominal>', 1), ',', '.') AS DOUBLE) AS nominal
FROM v
"""


def rates_from_xml(spark: SparkSession, tables_dir: str, codes: Sequence[str] | None = None) -> DataFrame:
    """(doc_id, month, currency, rate) of every listed Valute of every document."""
    return docs_source.rates_from_xml(inputs.rate_docs(spark, tables_dir), codes)


RATES_FROM_XML_SQL = f"""
SELECT doc_id, month, currency, CASE WHEN nominal <> 0 THEN value / nominal END AS rate FROM ({VALUTES_SQL})
"""


def currency_filter(spark: SparkSession, tables_dir: str, codes: Sequence[str] = REPORT_CODES) -> DataFrame:
    """Parsed rates of the listed currency codes only."""
    parsed = rates_from_xml(spark, tables_dir)
    return parsed.where(F.col("currency").isin(list(codes)))


CURRENCY_FILTER_SQL = f"""
SELECT * FROM ({RATES_FROM_XML_SQL}) WHERE currency IN ({", ".join(f"'{c}'" for c in REPORT_CODES)})
"""


def parse_decimal_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value and Nominal of every Valute read as doubles."""
    return docs_source.decimal_comma_values(inputs.rate_docs(spark, tables_dir))


PARSE_DECIMAL_COMMA_SQL = f"SELECT doc_id, currency, value, nominal FROM ({VALUTES_SQL})"


def to_roubles(spark: SparkSession, tables_dir: str, amount: float = 1.0) -> DataFrame:
    """Roubles for ``amount`` units of each quoted currency."""
    v = parse_decimal_comma(spark, tables_dir)
    return v.select("doc_id", "currency", convert(F.col("value"), F.col("nominal"), amount).alias("roubles"))


TO_ROUBLES_SQL = f"""
SELECT doc_id, currency, CASE WHEN nominal <> 0 THEN 1.0 * value / nominal END AS roubles FROM ({VALUTES_SQL})
"""


def rates_wide(spark: SparkSession, tables_dir: str, codes: Sequence[str] = REPORT_CODES) -> DataFrame:
    """Wide monthly table 2003-01 up to 2022-07 (excluded), one column per code."""
    parsed = rates_from_xml(spark, tables_dir, codes)
    return rates.rates_wide(parsed, rates.month_spine(spark), codes)


RATES_WIDE_SQL = f"""
WITH r AS ({RATES_FROM_XML_SQL}),
     m AS (SELECT strftime(d, '%Y-%m') AS month FROM range(DATE '2003-01-01', DATE '2022-07-01', INTERVAL 1 MONTH) t(d))
SELECT m.month AS date,
       {", ".join(f"max(rate) FILTER (WHERE currency = '{c}') AS {c}" for c in REPORT_CODES)}
FROM m LEFT JOIN r ON r.month = m.month GROUP BY m.month
"""


def rates_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored wide rate table unpivoted to (month, currency, rate)."""
    return rates.rates_long(read_table(spark, tables_dir, "currency_rates"))


RATES_LONG_SQL = " UNION ALL ".join(
    f"SELECT date AS month, '{c}' AS currency, CAST({c} AS DOUBLE) AS rate FROM currency_rates"
    for c in REPORT_CODES
)


def rates_xml_to_store(spark: SparkSession, tables_dir: str, codes: Sequence[str] = REPORT_CODES) -> DataFrame:
    """Parse every document into a long (month, currency, rate) table and
    store it, replacing the stored rates; fails on conflicting rates."""
    parsed = rates_from_xml(spark, tables_dir, codes).select("month", "currency", "rate")
    lookup = rates.checked_lookup(parsed)
    path = new_dir(spark, "rates")
    store.replace_table(lookup, path)
    return store.read_stored(spark, path, "month string, currency string, rate double")


RATES_XML_TO_STORE_SQL = f"""
SELECT month, currency, max(rate) AS rate FROM ({CURRENCY_FILTER_SQL})
WHERE rate IS NOT NULL GROUP BY month, currency
"""


def build_rate_table(
    spark: SparkSession, tables_dir: str, threshold: int = FREQUENT_CURRENCY_THRESHOLD
) -> DataFrame:
    """Monthly rates over the postings' month span for the frequent foreign
    currencies, from the rate documents; also written as a wide CSV.

    Span and currencies come from one aggregate over the postings (a row per
    currency code), so they follow the data instead of being fixed.
    """
    p = inputs.postings(spark, tables_dir, "salary_currency", "published_at")
    month = F.substring("published_at", 1, 7)
    per_code = p.groupBy("salary_currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("published_at").isNotNull(), month)).alias("lo"),
        F.max(F.when(F.col("published_at").isNotNull(), month)).alias("hi"),
    )
    summary = per_code.agg(
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.sort_array(
            F.collect_list(
                F.when(
                    F.col("salary_currency").isNotNull()
                    & (F.col("salary_currency") != "RUR")
                    & (F.col("n") > threshold),
                    F.col("salary_currency"),
                )
            )
        ).alias("codes"),
    ).first()
    codes = list(summary["codes"])
    if summary["lo"] is None or not codes:
        schema = "date string, currency string, rate double"
        return spark.createDataFrame([], schema)
    grid = rates.month_currency_grid(spark, summary["lo"], summary["hi"], codes)
    parsed = rates_from_xml(spark, tables_dir, codes).select("month", "currency", "rate")
    lookup = rates.checked_lookup(parsed).withColumnRenamed("month", "date")
    long = grid.join(lookup, ["date", "currency"], "left").select("date", "currency", "rate")
    wide = long.groupBy("date").pivot("currency", codes).agg(F.max("rate")).orderBy("date")
    write_csv(wide, new_dir(spark, "rate_table"), overwrite=True)
    return long


BUILD_RATE_TABLE_SQL = f"""
WITH span AS (SELECT min(left(published_at, 7)) AS lo, max(left(published_at, 7)) AS hi FROM postings
              WHERE published_at IS NOT NULL),
     codes AS (SELECT salary_currency AS currency FROM postings WHERE salary_currency IS NOT NULL
               AND salary_currency <> 'RUR' GROUP BY salary_currency HAVING count(*) > {FREQUENT_CURRENCY_THRESHOLD}),
     months AS (SELECT strftime(d, '%Y-%m') AS date FROM span,
                range(CAST(span.lo || '-01' AS DATE), CAST(span.hi || '-01' AS DATE) + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)),
     r AS (SELECT month, currency, max(rate) AS rate FROM ({RATES_FROM_XML_SQL}) WHERE rate IS NOT NULL
           GROUP BY month, currency)
SELECT months.date, codes.currency, r.rate FROM months CROSS JOIN codes
LEFT JOIN r ON r.month = months.date AND r.currency = codes.currency
"""


def rate_doc_quality(spark: SparkSession, tables_dir: str, codes: Sequence[str] = REPORT_CODES) -> DataFrame:
    """Per requested month: documents landed, distinct bodies, the date the
    documents state and how far it lies before the month, entries quoted,
    and how many of the reported currencies no document quotes."""
    return docs_source.document_summary(inputs.rate_docs(spark, tables_dir), codes)


RATE_DOC_QUALITY_SQL = f"""
WITH d AS (
  SELECT month, sha256(body) AS digest,
         try_strptime(regexp_extract(body, '<ValCurs Date="([^"]*)"', 1), '%d.%m.%Y')::DATE AS doc_date,
         len(regexp_extract_all(body, '<Valute[ >]')) AS valutes,
         regexp_extract_all(body, '<CharCode>([^<]*)</CharCode>', 1) AS quoted
  FROM rate_docs),
m AS (
  SELECT month, count(*) AS documents, count(DISTINCT digest) AS distinct_bodies, min(doc_date) AS doc_date,
         max(valutes) AS valutes, list_distinct(flatten(list(quoted))) AS seen
  FROM d GROUP BY month)
SELECT month, documents, distinct_bodies, doc_date,
       CAST(date_diff('day', doc_date, CAST(month || '-01' AS DATE)) AS INTEGER) AS days_before,
       CAST(valutes AS INTEGER) AS valutes,
       CAST(len(list_filter([{", ".join(f"'{c}'" for c in REPORT_CODES)}], lambda c: NOT list_contains(seen, c))) AS INTEGER) AS missing_codes
FROM m
"""
