"""Year sheets for every stored report request in one job.

The request table is small and of fixed size, so its rows are read on
the Spark driver and turned into expressions.  The postings are read once
and grouped by title and the two year keys (local year for the frame
rules, stored month's year for the database rules), with partial sums
combined before the shuffle.  Titles repeat a great deal, so every
request's match is then evaluated once per distinct title and year, as a
conditional aggregate grouped by the two year keys.  No posting is paired
with a request row, so the work does not grow with a join product.
Requests are taken in chunks so a long request list splits into a few
passes over the grouped table (written once to the checkpoint folder)
instead of one huge projection.

The regional variant keeps the city in the grouping and scopes each
request's counts to the postings of its stored region, after dropping
postings outside every requested region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.functions import dates, matching
from salarium.operators import vacancy_rows
from salarium.operators.year_stats import floored_mean
from salarium.plans import inputs
from salarium.settings import FIRST_YEAR, LAST_YEAR
from salarium.sources.tables import read_table
from salarium.workspace import checkpointed

REQUESTS_PER_PASS = 48

_OUT = "request_id bigint, profile string, year int, mean bigint, count bigint, prof_mean bigint, prof_count bigint"
_REGION_OUT = (
    "request_id bigint, profile string, region string, year int, mean bigint, count bigint, "
    "prof_mean bigint, prof_count bigint"
)


def _rows(spark: SparkSession, tables_dir: str, where: Column | None = None, scoped: bool = False) -> DataFrame:
    """Postings grouped by title and the two year keys (and the city, for
    regional reports): row count, sum of frame salaries, count and sum of
    database salaries.  Titles repeat a great deal, so every request's
    pattern is then tried once per distinct title and year instead of once
    per posting; the grouping combines partial sums before its shuffle, so a
    very common title never lands on one task whole."""
    p = inputs.postings(spark, tables_dir, *inputs.POSTING_FIELDS, where=where)
    priced = vacancy_rows.priced_postings(p, inputs.rate_lookup(spark, tables_dir))
    keys = [
        F.col("name"),
        dates.local_year(F.col("published_at")).alias("fyear"),
        dates.year_of_month(F.col("month")).cast("int").alias("syear"),
    ]
    if scoped:
        keys.append(matching.region_key(F.col("area_name")).alias("akey"))
    per_title = priced.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(vacancy_rows.frame_salary()).alias("fsal"),
        F.count(vacancy_rows.sql_salary()).alias("sn"),
        F.sum(vacancy_rows.sql_salary()).alias("ssal"),
    )
    return per_title.select(
        "*",
        F.lower("name").alias("lname"),
        matching.ascii_lower(F.col("name")).alias("aname"),
    )


def _rows_where(cond: Column) -> Column:
    """Postings of the title groups where ``cond`` holds (0 when none)."""
    return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0).cast("long"))


def _scope(request, scoped: bool) -> Column:
    """Rows a request reports on: its region's postings, or all of them."""
    if not scoped:
        return F.lit(True)
    return F.col("akey") == matching.region_key(F.lit(request["region"]))


def _chunk_report(spark: SparkSession, rows: DataFrame, chunk: list, scoped: bool = False) -> DataFrame:
    frame = [r for r in chunk if r["profile"] == "frame"]
    sql = [r for r in chunk if r["profile"] == "sql"]
    aggs: list[Column] = []
    for r in frame:
        rid = r["request_id"]
        base = _scope(r, scoped)
        m = base & matching.regex_on_lowered(F.col("lname"), r["profession"])
        # Unscoped requests share one base count and sum: equal aggregates
        # are computed once.
        aggs += [
            _rows_where(base).alias(f"fa_{rid}"),
            F.sum(F.when(base, F.col("fsal"))).alias(f"fb_{rid}"),
            _rows_where(m).alias(f"fn_{rid}"),
            F.sum(F.when(m, F.col("fsal"))).alias(f"fs_{rid}"),
        ]
    for r in sql:
        m = _scope(r, scoped) & matching.suffix_on_folded(F.col("aname"), r["profession"])
        aggs += [
            _rows_where(m).alias(f"sr_{r['request_id']}"),
            F.sum(F.when(m, F.col("sn"))).alias(f"sk_{r['request_id']}"),
            F.sum(F.when(m, F.col("ssal"))).alias(f"st_{r['request_id']}"),
        ]
    # One row per (local year, stored month's year): a few dozen rows, read
    # by both branches below, so it is computed once.
    keyed = checkpointed(rows.groupBy("fyear", "syear").agg(*aggs))
    parts = []
    if frame:
        per_year = keyed.where(F.col("fyear").isNotNull()).groupBy(F.col("fyear").alias("year")).agg(
            *(F.sum(c).alias(c) for c in keyed.columns if c[:3] in ("fa_", "fb_", "fn_", "fs_"))
        )
        entries = [
            F.struct(
                F.lit(r["request_id"]).cast("long").alias("request_id"),
                F.lit("frame").alias("profile"),
                F.lit(r["region"]).cast("string").alias("region"),
                floored_mean(F.col(f"fb_{r['request_id']}"), F.col(f"fa_{r['request_id']}")).alias("mean"),
                F.col(f"fa_{r['request_id']}").alias("count"),
                floored_mean(F.col(f"fs_{r['request_id']}"), F.col(f"fn_{r['request_id']}")).alias("prof_mean"),
                F.col(f"fn_{r['request_id']}").alias("prof_count"),
                (F.col(f"fa_{r['request_id']}") > 0).alias("keep"),
            )
            for r in frame
        ]
        parts.append(per_year.select("year", F.explode(F.array(*entries)).alias("e")))
    if sql:
        cols = [c for c in keyed.columns if c[:3] in ("sr_", "sk_", "st_")]
        per_year = keyed.where(F.col("syear").isNotNull()).groupBy(F.col("syear").alias("year")).agg(
            *(F.sum(c).alias(c) for c in cols)
        )
        spine = spark.range(FIRST_YEAR, LAST_YEAR + 1).select(F.col("id").cast("int").alias("year"), F.lit(True).alias("in_range"))
        filled = per_year.join(spine, "year", "full_outer")
        entries = []
        for r in sql:
            rid = r["request_id"]
            k = F.coalesce(F.col(f"sk_{rid}"), F.lit(0))
            n = F.coalesce(F.col(f"sr_{rid}"), F.lit(0))
            mean = F.when(n == 0, F.lit(0)).otherwise(F.round(F.col(f"st_{rid}") / F.col(f"sk_{rid}")).cast("long"))
            entries.append(
                F.struct(
                    F.lit(rid).cast("long").alias("request_id"),
                    F.lit("sql").alias("profile"),
                    F.lit(r["region"]).cast("string").alias("region"),
                    mean.alias("mean"),
                    k.alias("count"),
                    mean.alias("prof_mean"),
                    k.alias("prof_count"),
                    ((n > 0) | F.coalesce(F.col("in_range"), F.lit(False))).alias("keep"),
                )
            )
        parts.append(filled.select("year", F.explode(F.array(*entries)).alias("e")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    region = [F.col("e.region").alias("region")] if scoped else []
    return out.where("e.keep").select(
        F.col("e.request_id").alias("request_id"),
        F.col("e.profile").alias("profile"),
        *region,
        F.col("year").cast("int").alias("year"),
        F.col("e.mean").cast("long").alias("mean"),
        F.col("e.count").cast("long").alias("count"),
        F.col("e.prof_mean").cast("long").alias("prof_mean"),
        F.col("e.prof_count").cast("long").alias("prof_count"),
    )


def _requests(spark: SparkSession, tables_dir: str, regional: bool) -> list:
    """Stored requests a report can run: a profession and the 'frame' or
    'sql' profile, and for regional reports a region that is not blank."""
    wanted = F.col("profession").isNotNull() & F.col("profile").isin("frame", "sql")
    if regional:
        wanted = wanted & F.coalesce(matching.region_key(F.col("region")) != "", F.lit(False))
    return (
        read_table(spark, tables_dir, "report_requests", "request_id", "profession", "profile", "region")
        .where(wanted)
        .orderBy("request_id")
        .collect()
    )


def _report(spark: SparkSession, rows: DataFrame, requests: list, scoped: bool) -> DataFrame:
    chunks = [requests[i : i + REQUESTS_PER_PASS] for i in range(0, len(requests), REQUESTS_PER_PASS)]
    if len(chunks) > 1:
        rows = checkpointed(rows)
    out = _chunk_report(spark, rows, chunks[0], scoped)
    for chunk in chunks[1:]:
        out = out.unionByName(_chunk_report(spark, rows, chunk, scoped))
    return out


def multi_profession_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year sheets of every stored request with a profession, each under its
    own profile's rules ('frame' or 'sql'); 'strict' requests give no rows.
    The region is stored with the request and not applied."""
    requests = _requests(spark, tables_dir, regional=False)
    if not requests:
        return spark.createDataFrame([], _OUT)
    return _report(spark, _rows(spark, tables_dir), requests, scoped=False)


def region_request_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year sheets of every stored request with a profession and a region,
    each over its region's postings alone (city and region compared without
    case or surrounding spaces) and under its own profile's rules: 'frame'
    as ``region_year_report``, 'sql' as ``sql_profession_report`` of the
    region.  Requests without a region, and 'strict' ones, give no rows.

    Postings outside every requested region are dropped right after the
    scan, before any rate is looked up.
    """
    requests = _requests(spark, tables_dir, regional=True)
    if not requests:
        return spark.createDataFrame([], _REGION_OUT)
    regions = sorted({r["region"] for r in requests})
    wanted = matching.region_key(F.col("area_name")).isin([matching.region_key(F.lit(x)) for x in regions])
    return _report(spark, _rows(spark, tables_dir, where=wanted, scoped=True), requests, scoped=True)
