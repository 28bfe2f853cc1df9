"""Loading the landed tables for the jobs, with only the columns they use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from salarium.operators.rates import stored_rate_lookup
from salarium.sources.tables import CELL_COLUMNS, read_table

POSTING_FIELDS = ("name", "salary_from", "salary_to", "salary_currency", "area_name", "published_at")


def postings(spark: SparkSession, tables_dir: str, *columns: str, where: Column | None = None) -> DataFrame:
    """The postings table, optionally only the rows ``where`` holds."""
    df = read_table(spark, tables_dir, "postings", *columns)
    return df if where is None else df.where(where)


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vacancy_cells", *CELL_COLUMNS)


def rate_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked (month, currency, rate) lookup from the stored rate table."""
    return stored_rate_lookup(read_table(spark, tables_dir, "currency_rates"))


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages")


def rate_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_docs", "doc_id", "month", "body")
