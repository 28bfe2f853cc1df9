"""Landed pages of the paged vacancy search API.

Bodies are parsed with ``try_parse_json`` into a variant, so truncated
text gives null instead of failing the task, and error objects are told
apart from result pages by their fields.  Typed fields are then read from
the variant inside the same task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEMS_TYPE = (
    "array<struct<id:string,premium:boolean,name:string,"
    "area:struct<id:string,name:string>,"
    "salary:struct<`from`:double,`to`:double,currency:string,gross:boolean>,"
    "published_at:string,employer:struct<name:string>>>"
)

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

RAW_POSTING_COLUMNS = (
    "name",
    "salary_from",
    "salary_to",
    "salary_currency",
    "area_name",
    "published_at",
)


def _field_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def parse_pages(pages: DataFrame, *keep: str) -> DataFrame:
    """Pages with their parse results.

    Adds ``is_json`` (the body parses as a JSON object), ``has_pages`` (it
    holds an integer 'pages'), ``reported_pages`` and ``items``.  ``keep``
    names the landed columns to carry along (all of them when empty).
    """
    carried = list(keep) if keep else [c for c in pages.columns if c != "body"]
    v = F.try_parse_json("body")
    parsed = pages.select(*carried, v.alias("_v"))
    obj = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    pages_type = _field_type(F.col("_v"), "$.pages")
    has_pages = obj & F.coalesce(pages_type.isin(*_INTEGER_TYPES), F.lit(False))
    return parsed.select(
        *carried,
        obj.alias("is_json"),
        has_pages.alias("has_pages"),
        F.when(has_pages, F.try_variant_get("_v", "$.pages", "int")).alias("reported_pages"),
        F.when(obj, F.try_variant_get("_v", "$.items", ITEMS_TYPE)).alias("items"),
    )


def flatten_items(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per element of ``items``: the six raw posting columns.

    A null or missing salary gives three nulls.  ``keep`` columns of the
    page are repeated on each of its rows.
    """
    return parsed.select(*keep, F.explode("items").alias("it")).select(
        *keep,
        F.col("it.name").alias("name"),
        F.col("it.salary.from").alias("salary_from"),
        F.col("it.salary.to").alias("salary_to"),
        F.col("it.salary.currency").alias("salary_currency"),
        F.col("it.area.name").alias("area_name"),
        F.col("it.published_at").alias("published_at"),
    )


def vacancies_from_json(pages: DataFrame) -> DataFrame:
    """Every item of every page whose body is a JSON object holding items[].

    No page rule applies: repeated fetches give repeated rows.
    """
    parsed = parse_pages(pages, "fetch_id").where("is_json AND items IS NOT NULL")
    return flatten_items(parsed, "fetch_id")
