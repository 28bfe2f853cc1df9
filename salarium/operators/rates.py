"""Monthly exchange rates: reshaping, lookup tables and currency summaries.

The lookup table has one row per (month, currency).  Its size is bounded
by the calendar and the currency list, not by the postings, so after a
size check it is broadcast and the postings never shuffle for the rate
join (which also keeps the hot RUR rows from skewing a shuffle).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.functions.dates import month_key
from salarium.functions.money import base_or_rate, nan_to_null
from salarium.settings import (
    BASE_CURRENCY,
    BROADCAST_MAX_ROWS,
    FREQUENT_CURRENCY_THRESHOLD,
    RATES_END_MONTH,
    RATES_FIRST_MONTH,
    REPORT_CODES,
)
from salarium.workspace import checkpointed


class ConflictingRatesError(ValueError):
    """Two sources give different rates for one month and currency."""


def rates_long(wide: DataFrame, codes: Sequence[str] = REPORT_CODES) -> DataFrame:
    """(month, currency, rate) from a wide table with a ``date`` column and
    one column per code.  Null cells stay as rows with a null rate."""
    typed = wide.select("date", *(F.col(c).cast("double").alias(c) for c in codes))
    return typed.unpivot("date", list(codes), "currency", "rate").withColumnRenamed("date", "month")


def rates_wide(
    rates: DataFrame, months: DataFrame, codes: Sequence[str] = REPORT_CODES
) -> DataFrame:
    """One row per month of ``months`` (column ``month``), one column per code.

    ``rates`` holds (month, currency, rate); identical repeats collapse and a
    month or code without a rate gives null.
    """
    pivoted = (
        rates.where(F.col("currency").isin(list(codes)))
        .groupBy("month")
        .pivot("currency", list(codes))
        .agg(F.max("rate"))
    )
    return (
        months.select("month")
        .join(pivoted, "month", "left")
        .select(F.col("month").alias("date"), *(F.col(c).cast("double").alias(c) for c in codes))
    )


def collapse_rates(rates: DataFrame) -> DataFrame:
    """One rate per (month, currency): null cells dropped, identical repeats
    collapsed.  Adds ``lowest``: it differs from ``rate`` exactly when the
    sources give different values."""
    return (
        rates.where(F.col("rate").isNotNull() & F.col("month").isNotNull())
        .groupBy("month", "currency")
        .agg(F.max("rate").alias("rate"), F.min("rate").alias("lowest"))
    )


def checked_lookup(rates: DataFrame) -> DataFrame:
    """A (month, currency, rate) lookup table, checked and ready to join.

    Fails with ``ConflictingRatesError`` if a month and currency has two
    different rates.  One small job over the rate table counts the rows and
    finds conflicts; the table is broadcast only when that count is small.
    """
    collapsed = collapse_rates(rates)
    same = F.col("lowest") == F.col("rate")
    stats = collapsed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~same).alias("conflicts"),
        F.min_by(F.struct("month", "currency", "lowest", "rate"), same).alias("example"),
    ).first()
    if stats["conflicts"]:
        ex = stats["example"]
        raise ConflictingRatesError(
            f"conflicting rates for {ex['currency']} in {ex['month']}: {ex['lowest']} and {ex['rate']}"
        )
    lookup = collapsed.select("month", "currency", "rate")
    return F.broadcast(lookup) if stats["rows"] <= BROADCAST_MAX_ROWS else lookup


def stored_rate_lookup(currency_rates: DataFrame) -> DataFrame:
    """Checked lookup table from the stored wide monthly rate table, with
    every currency that has a column there."""
    return checked_lookup(rates_long(currency_rates, [c for c in currency_rates.columns if c != "date"]))


def attach_monthly_rate(
    df: DataFrame,
    lookup: DataFrame,
    date_col: str = "published_at",
    currency_col: str = "salary_currency",
    known: Sequence[str] = (),
) -> DataFrame:
    """Adds ``month`` (first seven characters of the date text) and ``rate``.

    The home currency is 1.0 in any month.  Other codes take the lookup's
    rate of exactly that month: nothing is carried forward, and a missing
    month, code or cell gives null.  ``known`` names further columns of the
    lookup to attach.
    """
    keyed = df.withColumn("month", month_key(F.col(date_col)))
    lk = lookup.select(
        F.col("month").alias("_rate_month"),
        F.col("currency").alias("_rate_currency"),
        F.col("rate").alias("_rate"),
        *known,
    )
    cond = (keyed["month"] == lk["_rate_month"]) & (keyed[currency_col] == lk["_rate_currency"])
    joined = keyed.join(lk, cond, "left")
    rate = base_or_rate(F.col(currency_col), F.col("_rate"))
    return joined.withColumn("rate", rate).drop("_rate_month", "_rate_currency", "_rate")


def clean_bounds(postings: DataFrame) -> DataFrame:
    """Postings with NaN salary bounds turned into null."""
    return postings.withColumn("salary_from", nan_to_null(F.col("salary_from"))).withColumn(
        "salary_to", nan_to_null(F.col("salary_to"))
    )


def month_spine(
    spark: SparkSession,
    first: str = RATES_FIRST_MONTH,
    last: str = RATES_END_MONTH,
    include_end: bool = False,
) -> DataFrame:
    """Every month from ``first`` up to ``last`` ('YYYY-MM'), the last one
    excluded unless ``include_end``: (month, request_date 'DD/MM/YYYY')."""
    start = F.to_date(F.lit(f"{first}-01"))
    stop = F.to_date(F.lit(f"{last}-01"))
    if not include_end:
        stop = F.add_months(stop, -1)
    days = spark.range(1).select(F.explode(F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))).alias("d"))
    return days.select(
        F.date_format("d", "yyyy-MM").alias("month"),
        F.date_format("d", "dd/MM/yyyy").alias("request_date"),
    )


def currency_counts(postings: DataFrame) -> DataFrame:
    """(currency, n): rows per non-null salary currency code."""
    return (
        postings.where(F.col("salary_currency").isNotNull())
        .groupBy(F.col("salary_currency").alias("currency"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def frequent_currencies(
    counts: DataFrame, threshold: int = FREQUENT_CURRENCY_THRESHOLD
) -> DataFrame:
    """Codes other than the home currency used by more than ``threshold`` rows."""
    return counts.where((F.col("currency") != BASE_CURRENCY) & (F.col("n") > threshold)).select(
        "currency"
    )


def date_range(postings: DataFrame) -> DataFrame:
    """First and last month of the date text: one row of year and month text."""
    span = postings.where(F.col("published_at").isNotNull()).agg(
        F.min("published_at").alias("lo"), F.max("published_at").alias("hi")
    )
    return span.select(
        F.substring("lo", 1, 4).alias("year_from"),
        F.substring("lo", 6, 2).alias("month_from"),
        F.substring("hi", 1, 4).alias("year_to"),
        F.substring("hi", 6, 2).alias("month_to"),
    )


def rate_gaps(postings: DataFrame, lookup: DataFrame) -> DataFrame:
    """(month, currency, n): postings that need a rate the lookup lacks.

    Counts rows with a foreign currency and at least one bound whose
    monthly rate is null.
    """
    rated = attach_monthly_rate(clean_bounds(postings), lookup)
    needs = (
        F.col("salary_currency").isNotNull()
        & (F.col("salary_currency") != BASE_CURRENCY)
        & (F.col("salary_from").isNotNull() | F.col("salary_to").isNotNull())
        & F.col("rate").isNull()
    )
    return (
        rated.where(needs)
        .groupBy("month", F.col("salary_currency").alias("currency"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def month_currency_grid(spark: SparkSession, first: str, last: str, codes: Iterable[str]) -> DataFrame:
    """(date, currency) for every month from ``first`` to ``last`` inclusive
    and every code, generated from one row."""
    months = month_spine(spark, first, last, include_end=True)
    return months.select(
        F.col("month").alias("date"), F.explode(F.array(*(F.lit(c) for c in codes))).alias("currency")
    )


def carried_rates(stored: DataFrame, quoted: DataFrame, max_months: int) -> DataFrame:
    """(month, currency, rate, rate_month, rate_source): the last known foreign rate of each month.

    ``stored`` and ``quoted`` are checked lookups; the stored rate of a month
    wins.  A rate holds from its month until the next known one, and for
    ``max_months`` further months at most, so a lookup by month alone finds
    the latest rate that isn't too old.
    """
    known = stored.withColumn("rate_source", F.lit("stored")).unionByName(quoted.withColumn("rate_source", F.lit("document")))
    one_each = (
        known.where((F.col("currency") != BASE_CURRENCY) & F.col("month").rlike("^[0-9]{4}-(0[1-9]|1[0-2])$"))
        .groupBy("currency", F.to_date(F.concat("month", F.lit("-01"))).alias("start"))
        .agg(F.max_by(F.struct("rate", F.col("month").alias("rate_month"), "rate_source"), F.col("rate_source") == "stored").alias("known"))
    )
    following = F.lead("start").over(Window.partitionBy("currency").orderBy("start"))  # a row a month
    until = F.least(F.add_months("start", max_months), F.add_months(following, -1))
    held = one_each.withColumn("until", until).select(
        "currency", "known", F.explode(F.sequence("start", "until", F.expr("INTERVAL 1 MONTH"))).alias("held")
    )
    return held.select(F.date_format("held", "yyyy-MM").alias("month"), "currency", "known.*")


def small_lookup(lookup: DataFrame) -> DataFrame:
    """A lookup table written once, to be broadcast if it is small enough."""
    table = checkpointed(lookup)
    return F.broadcast(table) if table.count() <= BROADCAST_MAX_ROWS else table
