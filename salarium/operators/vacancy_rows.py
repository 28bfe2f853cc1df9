"""Row builders of the three profiles.

* ``strict``: raw text cells, complete rows only, cleaned, fixed rates.
* ``frame``: typed postings at monthly rates; every row is kept.
* ``sql``: the stored vacancies table, single-precision money, month keys.

Each builder is one projection (plus the broadcast rate join), so the
reports on top of it read the source once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salarium.functions.dates import local_year, month_key, year_of_month
from salarium.functions.money import (
    currency_label,
    fixed_rate,
    salary_frame,
    salary_sql,
    salary_strict,
    text_to_double,
)
from salarium.functions.text import clean_cell
from salarium.operators.rates import attach_monthly_rate, clean_bounds


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when every column is non-null and, for text, not ''.

    A lone space or 'NA' counts as filled.
    """
    cols = columns or df.columns
    types = dict(df.dtypes)
    conds = []
    for c in cols:
        col = F.col(f"`{c}`")
        conds.append(col.isNotNull() & (col != "") if types[c] == "string" else col.isNotNull())
    out = conds[0]
    for cond in conds[1:]:
        out = out & cond
    return out


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with every cell filled, unchanged; repeats kept."""
    return df.where(is_complete(df))


def input_check(df: DataFrame) -> DataFrame:
    """One row: rows, complete_rows and a status of 'empty',
    'no_complete_rows' or 'ok'."""
    summary = df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_complete(df)).alias("complete_rows")
    )
    status = (
        F.when(F.col("rows") == 0, "empty")
        .when(F.col("complete_rows") == 0, "no_complete_rows")
        .otherwise("ok")
    )
    return summary.select("rows", "complete_rows", status.alias("status"))


def clean_columns(df: DataFrame) -> DataFrame:
    """Every text column cleaned (tags removed, lines trimmed and collapsed,
    rejoined with LF); other columns unchanged; nulls stay null."""
    out = []
    for name, dtype in df.dtypes:
        col = F.col(f"`{name}`")
        out.append(clean_cell(col).alias(name) if dtype == "string" else col)
    return df.select(*out)


SALARY_STRUCT = T.StructType(
    [
        T.StructField("salary_from", T.DoubleType()),
        T.StructField("salary_to", T.DoubleType()),
        T.StructField("salary_currency", T.StringType()),
    ]
)


def typed_vacancies(cells: DataFrame) -> DataFrame:
    """Raw text rows typed: bounds as doubles and the currency as its label,
    nested in ``salary``; ``year`` from the date text; name and city kept."""
    salary = F.struct(
        text_to_double(F.col("salary_from")).alias("salary_from"),
        text_to_double(F.col("salary_to")).alias("salary_to"),
        currency_label(F.col("salary_currency")).alias("salary_currency"),
    )
    return cells.select(
        "line_no", "name", salary.alias("salary"), "area_name", local_year(F.col("published_at")).alias("year")
    )


def strict_salary(cells: DataFrame) -> Column:
    """Fixed-rate salary of a text row (bounds trimmed and parsed)."""
    return salary_strict(
        text_to_double(F.col("salary_from")),
        text_to_double(F.col("salary_to")),
        fixed_rate(F.col("salary_currency")),
    )


def strict_rows(cells: DataFrame, *keep: str) -> DataFrame:
    """Rows of the strict report: (line_no, name, area_name, salary, year).
    ``keep`` adds cleaned cells.

    Complete rows only, decided before cleaning; then every text cell is
    cleaned; rows whose salary or year is null are dropped.
    """
    cleaned = clean_columns(complete_rows(cells))
    rows = cleaned.select(
        "line_no",
        "name",
        "area_name",
        strict_salary(cleaned).alias("salary"),
        local_year(F.col("published_at")).alias("year"),
        *keep,
    )
    return rows.where(F.col("salary").isNotNull() & F.col("year").isNotNull())


def priced_postings(postings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Postings with NaN bounds nulled, plus ``month`` and the monthly ``rate``."""
    return attach_monthly_rate(clean_bounds(postings), lookup)


def frame_salary() -> Column:
    return salary_frame(F.col("salary_from"), F.col("salary_to"), F.col("rate"))


def sql_salary() -> Column:
    return salary_sql(F.col("salary_from"), F.col("salary_to"), F.col("rate"))


def normalised_postings(postings: DataFrame, lookup: DataFrame, *keep: str) -> DataFrame:
    """(name, salary, area_name, published_at): one rouble salary per posting
    at its month's rate; every row kept.  ``keep`` adds posting columns."""
    priced = priced_postings(postings, lookup)
    return priced.select(*keep, "name", frame_salary().alias("salary"), "area_name", "published_at")


def frame_rows(postings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows of the frame reports: (name, salary, area_name, year)."""
    priced = priced_postings(postings, lookup)
    return priced.select(
        "name", frame_salary().alias("salary"), "area_name", local_year(F.col("published_at")).alias("year")
    )


def stored_vacancies(postings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows of the stored vacancies table of the database path:
    (name, salary, area_name, published_at as 'YYYY-MM', year)."""
    priced = priced_postings(postings, lookup)
    return priced.select(
        "name",
        sql_salary().alias("salary"),
        "area_name",
        month_key(F.col("published_at")).alias("published_at"),
        local_year(F.col("published_at")).alias("year"),
    )


def with_month_year(stored: DataFrame) -> DataFrame:
    """Stored rows with ``year`` taken from the stored month (null when the
    month is not a valid date), as the database reports read it."""
    return stored.withColumn("year", year_of_month(F.col("published_at")).cast("int"))
