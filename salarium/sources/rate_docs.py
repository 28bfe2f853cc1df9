"""Central-bank rate documents (XML ``ValCurs``) as rate rows.

Each landed document is one row with its XML text.  ``from_xml`` parses
the text inside the task that holds it, so documents never meet on one
machine.  The array type of ``Valute`` is declared: inference would turn a
document with a single entry into a struct.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salarium.functions.money import parse_decimal_comma, to_roubles

VALCURS_SCHEMA = T.StructType(
    [
        T.StructField("_Date", T.StringType()),
        T.StructField(
            "Valute",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("CharCode", T.StringType()),
                        T.StructField("Nominal", T.StringType()),
                        T.StructField("Name", T.StringType()),
                        T.StructField("Value", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def valutes(docs: DataFrame) -> DataFrame:
    """One row per ``Valute`` of every document: (doc_id, month, currency,
    value text, nominal text).  A document without entries gives no rows."""
    parsed = docs.select("doc_id", "month", F.from_xml("body", VALCURS_SCHEMA).alias("x"))
    return parsed.select(
        "doc_id", "month", F.explode("x.Valute").alias("v")
    ).select(
        "doc_id",
        "month",
        F.col("v.CharCode").alias("currency"),
        F.col("v.Value").alias("value_text"),
        F.col("v.Nominal").alias("nominal_text"),
    )


def decimal_comma_values(docs: DataFrame) -> DataFrame:
    """(doc_id, currency, value, nominal) with decimal commas read as points."""
    return valutes(docs).select(
        "doc_id",
        "currency",
        parse_decimal_comma(F.col("value_text")).alias("value"),
        parse_decimal_comma(F.col("nominal_text")).alias("nominal"),
    )


def rates_from_xml(docs: DataFrame, codes: Iterable[str] | None = None) -> DataFrame:
    """(doc_id, month, currency, rate): roubles per unit, Value / Nominal.

    The month is the one that was requested, not the document's own date.
    ``codes`` keeps only those currency codes (exact comparison); None keeps
    every code.
    """
    v = valutes(docs)
    if codes is not None:
        v = v.where(F.col("currency").isin(list(codes)))
    return v.select(
        "doc_id",
        "month",
        "currency",
        to_roubles(
            parse_decimal_comma(F.col("value_text")), parse_decimal_comma(F.col("nominal_text"))
        ).alias("rate"),
    )


def document_summary(docs: DataFrame, codes: Iterable[str]) -> DataFrame:
    """One row per requested month: how its landed documents look.

    (month, documents, distinct_bodies, doc_date, days_before, valutes,
    missing_codes): ``doc_date`` is the earliest date a document states,
    ``days_before`` how many days that lies before the first of the
    requested month, ``valutes`` the most entries in one document and
    ``missing_codes`` how many of ``codes`` no document of the month quotes.
    """
    wanted = F.array(*(F.lit(c) for c in codes))
    parsed = docs.select(
        "month",
        F.sha2("body", 256).alias("digest"),
        F.from_xml("body", VALCURS_SCHEMA).alias("x"),
    ).select(
        "month",
        "digest",
        F.try_to_date(F.col("x._Date"), "dd.MM.yyyy").alias("doc_date"),
        F.coalesce(F.size("x.Valute"), F.lit(0)).alias("valutes"),
        F.coalesce(F.col("x.Valute.CharCode"), F.array().cast("array<string>")).alias("quoted"),
    )
    per_month = parsed.groupBy("month").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("digest").alias("distinct_bodies"),
        F.min("doc_date").alias("doc_date"),
        F.max("valutes").alias("valutes"),
        F.array_distinct(F.flatten(F.collect_list(F.array_intersect("quoted", wanted)))).alias("_seen"),
    )
    first_day = F.try_to_date(F.concat(F.col("month"), F.lit("-01")), "yyyy-MM-dd")
    return per_month.select(
        "month",
        "documents",
        "distinct_bodies",
        "doc_date",
        F.datediff(first_day, F.col("doc_date")).alias("days_before"),
        F.col("valutes").cast("int").alias("valutes"),
        F.size(F.array_except(wanted, F.col("_seen"))).alias("missing_codes"),
    )
