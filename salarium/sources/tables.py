"""Reading the landed tables of a tables folder.

Each table is a Parquet dataset ``<tables_dir>/<name>.parquet``.  Selecting
columns here lets the Parquet scan read only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The Parquet table ``name``, restricted to ``columns`` when given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


POSTING_COLUMNS = (
    "vacancy_id",
    "name",
    "salary_from",
    "salary_to",
    "salary_currency",
    "area_name",
    "published_at",
    "loaded_at",
)

CELL_COLUMNS = (
    "line_no",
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
