"""Header CSV files: text, inferred and typed scans, and the CSV sink.

Columns are bound by header name.  ``multiLine`` is on because cells may
hold line breaks; it makes each file one split, so files above half a
gigabyte are cut into records first, by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.settings import NA_TOKENS
from salarium.sources.csv_records import csv_records

#: Part of a large file that one task reads.
SPLIT_BYTES = 64 << 20
#: Files of up to so many splits are read whole, one task each: cutting takes longer.
WHOLE_SPLITS = 8

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _has_large_file(spark: SparkSession, path: str, most: int) -> bool:
    files = spark.read.format("binaryFile").load(path)
    if len(files.columns) > 4:  # folders named by a column's value, which only Spark's reader adds
        return False
    return (files.agg(F.max("length")).first()[0] or 0) > most


def _read_text(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    df = spark.read.options(**_READ_OPTIONS).csv(path)
    names = df.columns
    if names and _has_large_file(spark, path, WHOLE_SPLITS * split_bytes):
        records = csv_records(spark, path, split_bytes)
        if records is not None:
            schema = ", ".join(f"_c{i} string" for i in range(len(names)))
            cells = F.from_csv("record", schema, {**_READ_OPTIONS, "header": "false", "lineSep": "\n"})
            df = spark.createDataFrame(records, "record string", verifySchema=False)
            df = df.select(cells.alias("cells")).select("cells.*").toDF(*names)
    # A byte-order mark that survives decoding would stick to the first name.
    first = names[0] if names else None
    if first is not None and first.startswith("﻿"):
        df = df.withColumnRenamed(first, first.lstrip("﻿"))
    return df


def csv_scan_text(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every cell as text; an empty cell reads as ''."""
    df = _read_text(spark, path, split_bytes)
    return df.select(*(F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns))


def null_tokens(c: Column, tokens=NA_TOKENS) -> Column:
    """Null for an empty cell or one of the missing-value tokens."""
    return F.when((c != "") & ~c.isin(*tokens), c)


_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def csv_scan_inferred(spark: SparkSession, path: str, tokens=NA_TOKENS) -> DataFrame:
    """Types inferred over the whole file; missing-value tokens are null.

    A column whose present values are all integers becomes bigint, one whose
    values all read as numbers becomes double, anything else stays text.
    The inference is one aggregate over the file.
    """
    raw = _read_text(spark, path)
    cleaned = raw.select(*(null_tokens(F.col(f"`{c}`"), tokens).alias(c) for c in raw.columns))
    checks = []
    for c in cleaned.columns:
        col = F.col(f"`{c}`")
        checks += [
            F.count(col).alias(f"n{len(checks)}"),
            # Digits beyond bigint are numbers, but not integers of a column.
            F.count_if(col.rlike(_INTEGER_TEXT) & col.try_cast("long").isNotNull()).alias(f"n{len(checks) + 1}"),
            F.count(col.try_cast("double")).alias(f"n{len(checks) + 2}"),
        ]
    counts = cleaned.agg(*checks).first()
    out = []
    for i, c in enumerate(cleaned.columns):
        present, ints, numbers = counts[3 * i], counts[3 * i + 1], counts[3 * i + 2]
        col = F.col(f"`{c}`")
        if present and ints == present:
            out.append(col.cast("long").alias(c))
        elif present and numbers == present:
            out.append(col.try_cast("double").alias(c))
        else:
            out.append(col)
    return cleaned.select(*out)


def csv_scan_typed(
    spark: SparkSession, path: str, types: Mapping[str, str], tokens=NA_TOKENS
) -> DataFrame:
    """Declared types bound by header name, in the order of ``types``.

    Integer text is read exactly; other numbers of an integer column go
    through double, so '125.0' reads as 125.
    """
    raw = _read_text(spark, path)
    out = []
    for name, type_name in types.items():
        col = null_tokens(F.col(f"`{name}`"), tokens)
        if type_name in ("bigint", "long", "int", "integer", "smallint"):
            exact = F.when(col.rlike(_INTEGER_TEXT), col.try_cast(type_name))
            col = F.coalesce(exact, col.try_cast("double").try_cast(type_name))
        elif type_name != "string":
            col = col.try_cast(type_name)
        out.append(col.alias(name))
    return raw.select(*out)


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Header CSV: no index, null as an empty cell, '' as a quoted empty cell,
    quotes doubled, surrounding spaces kept.

    With ``overwrite`` an existing folder at ``path`` is replaced; callers
    pass it only for folders their own run created.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A folder written by ``write_csv`` read back as text, empty cells null."""
    df = _read_text(spark, path)
    return df.select(*(F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in df.columns))
