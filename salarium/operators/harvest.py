"""Page rules of a harvest run over landed API pages.

A run is split into time slices; each slice is read page by page.  The
rules decide which landed pages count:

* a page is usable when it has status 200 and a JSON object body;
* repeated fetches of one (run, slice, page) collapse to the earliest
  fetch_id;
* in a slice, the first page whose zero-based number equals its own
  reported page count ends the slice: it and later pages are dropped.

All decisions are aggregates on small key columns (no page bodies move),
and the usable page bodies are then picked by a semi-join on fetch_id.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.operators.latest import LATEST_SCHEMA
from salarium.sources.api_pages import flatten_items, parse_pages
from salarium.sources.buckets import BUCKETS, merge_into_buckets, read_buckets
from salarium.workspace import checkpointed

_KEYS = ("run_id", "slice_no", "page_no")
PAGE_COLUMNS = ("fetch_id", "run_id", "slice_no", "page_no", "http_status", "date_from", "date_to")


def usable(parsed: DataFrame, require_pages: bool) -> DataFrame:
    """Parsed pages that can be used: status 200 and a JSON object body,
    with an integer 'pages' when ``require_pages``."""
    ok = (F.col("http_status") == 200) & F.col("is_json")
    if require_pages:
        ok = ok & F.col("has_pages")
    return parsed.where(ok)


def rejected_pages(parsed: DataFrame) -> DataFrame:
    """Pages to quarantine, with the reason: an error status or a body that
    is not a JSON object."""
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("status "), F.col("http_status").cast("string")))
        .when(~F.col("is_json"), F.lit("unparsable body"))
    )
    return parsed.select("fetch_id", "run_id", "slice_no", "page_no", "http_status", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def kept_pages(parsed: DataFrame, require_pages: bool = True) -> DataFrame:
    """(fetch_id, run_id, slice_no, page_no) of the pages a harvest keeps.

    Of repeated fetches of a page the earliest counts, and only those left
    decide where their slice ends.
    """
    firsts = usable(parsed, require_pages).groupBy(*_KEYS).agg(
        F.min(F.struct("fetch_id", "reported_pages")).alias("first")
    ).select(*_KEYS, "first.*")
    ends = F.when(F.col("page_no") == F.col("reported_pages"), F.col("page_no"))
    cut = F.min(ends).over(Window.partitionBy("run_id", "slice_no"))
    kept = firsts.withColumn("cut", cut).where(F.col("cut").isNull() | (F.col("page_no") < F.col("cut")))
    return kept.select("fetch_id", *_KEYS)


def harvest_pages(pages: DataFrame) -> DataFrame:
    """Pages kept by the slice rule among pages with an integer 'pages'."""
    return kept_pages(parse_pages(pages, *PAGE_COLUMNS), require_pages=True)


def harvested_postings(pages: DataFrame, *keep: str) -> DataFrame:
    """Six-column raw postings from the items of the kept pages.

    ``keep`` names page columns (run_id, slice_no, page_no, ...) to repeat
    on each row.  The same vacancy in two slices gives two rows.
    """
    parsed = parse_pages(pages, *PAGE_COLUMNS)
    kept = kept_pages(parsed, require_pages=False).select("fetch_id")
    bodies = parsed.join(kept, "fetch_id", "left_semi")
    return flatten_items(bodies, *keep)


_SIGHTING = ("loaded_at", "fetch_id", "place")
SIGHTINGS_SCHEMA = f"{LATEST_SCHEMA}, fetch_id bigint, place int"


def sightings(pages: DataFrame) -> DataFrame:
    """Vacancies on the pages that ``harvest_pages`` keeps: vacancy_id, the six
    posting columns, and which sighting it is (page time, fetch, place in the
    items).  Items without a whole number as id are left out."""
    parsed = parse_pages(pages, *PAGE_COLUMNS, "fetched_at")
    bodies = parsed.join(kept_pages(parsed).select("fetch_id"), "fetch_id", "left_semi")
    items = bodies.select("fetch_id", F.col("fetched_at").cast("timestamp_ntz").alias("loaded_at"), F.posexplode("items").alias("place", "it"))
    one_each = items.select("fetch_id", "loaded_at", "place", F.col("it.id").alias("id"), F.array("it").alias("items"))
    found = flatten_items(one_each, "id", *_SIGHTING)
    return found.withColumn("vacancy_id", F.col("id").try_cast("long")).where("vacancy_id IS NOT NULL").drop("id")


def last_sightings(found: DataFrame) -> DataFrame:
    """One row for each vacancy of ``sightings``: its last one."""
    values = [c for c in found.columns if c not in (*_SIGHTING, "vacancy_id")]
    last = found.groupBy("vacancy_id").agg(F.max(F.struct(*_SIGHTING, *values)).alias("last"))
    return last.select("vacancy_id", "last.*")


def merge_sightings(path: str, pages: DataFrame, buckets: int = BUCKETS) -> None:
    """Merge the vacancies of landed pages into the table stored at ``path``:
    one row for each, its last sighting.

    Only buckets with a vacancy of these pages are rewritten.  Runs can be
    merged in any order and more than once.
    """
    merge_into_buckets(path, checkpointed(sightings(pages)), "vacancy_id", SIGHTINGS_SCHEMA, last_sightings, buckets)


def current_sightings(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``merge_sightings`` stored at ``path``."""
    return read_buckets(spark, path, SIGHTINGS_SCHEMA)


def page_keys(parsed: DataFrame) -> DataFrame:
    """What the page rules look at, without the bodies, with each page's
    number of items.  Bodies are parsed once for it: it is written to the
    checkpoint folder, where every rule reads it."""
    return checkpointed(
        parsed.select(
            *PAGE_COLUMNS, "is_json", "has_pages", "reported_pages",
            F.coalesce(F.size("items"), F.lit(0)).alias("n_items"),
        )
    )


def missing_pages(pages: DataFrame) -> DataFrame:
    """(run_id, slice_no, page_no, date_from, date_to) of expected pages that
    have no good landing, for re-fetching.

    A slice expects pages 0 .. P-1, P being the largest count reported by
    its good pages (status 200 and an integer 'pages'); a slice without a
    good page expects page 0.
    """
    return missing_of(page_keys(parse_pages(pages, *PAGE_COLUMNS)))


def missing_of(parsed: DataFrame) -> DataFrame:
    """``missing_pages`` for pages already run through ``parse_pages``."""
    good = (F.col("http_status") == 200) & F.col("has_pages")
    slices = parsed.groupBy("run_id", "slice_no").agg(
        F.min("date_from").alias("date_from"),
        F.min("date_to").alias("date_to"),
        F.max(F.when(good, F.col("reported_pages"))).alias("_p"),
        F.max(good).alias("_any_good"),
    )
    expected_pages = (
        F.when(~F.col("_any_good"), F.array(F.lit(0)))
        .when(F.col("_p") > 0, F.sequence(F.lit(0), F.col("_p") - 1))
        .otherwise(F.array().cast("array<int>"))
    )
    expected = slices.select(
        "run_id", "slice_no", F.explode(expected_pages).alias("page_no"), "date_from", "date_to"
    )
    landed = usable(parsed, require_pages=True).select(*_KEYS).distinct()
    return expected.join(landed, list(_KEYS), "left_anti").select(
        "run_id", "slice_no", F.col("page_no").cast("int").alias("page_no"), "date_from", "date_to"
    )


def harvest_slices(
    spark: SparkSession,
    as_of: str,
    hours: int,
    max_rows: int,
    per_page: int = 100,
    pages: int = 20,
) -> DataFrame:
    """Request manifest of a harvest run: (slice_no, page_no, date_from, date_to).

    The API returns at most ``per_page * pages`` rows per query, so the last
    ``hours`` before ``as_of`` are cut into k = ceil(max_rows / (per_page *
    pages)) slices of ceil(hours / k) hours each.  ``as_of`` is a timestamp
    text, truncated to the minute; the clock is never read.
    """
    k = math.ceil(max_rows / (per_page * pages))
    width = math.ceil(hours / k)
    start = F.date_trunc("minute", F.to_timestamp_ntz(F.lit(as_of))) - F.make_dt_interval(
        hours=F.lit(hours)
    )
    slices = spark.range(k).select(F.col("id").cast("int").alias("slice_no"))
    return slices.select(
        "slice_no",
        F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("page_no"),
        (start + F.make_dt_interval(hours=F.col("slice_no") * width)).alias("date_from"),
        (start + F.make_dt_interval(hours=(F.col("slice_no") + 1) * width)).alias("date_to"),
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """UNION ALL of harvest batches by column name; a column missing from a
    batch is null there, and repeated rows stay."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def run_quality(pages: DataFrame) -> DataFrame:
    """One row per harvest run: how complete and clean its landing was.

    (run_id, slices, fetches, distinct_pages, repeated_fetches, error_pages,
    unparsable_pages, missing_pages, kept_pages, items).  Bodies are parsed
    once into key columns and an item count, written to the checkpoint
    folder; every part below is an aggregate per run over that projection,
    and the tables joined are one row per run.
    """
    keys = page_keys(parse_pages(pages, *PAGE_COLUMNS))
    fetches = keys.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("http_status") != 200).alias("error_pages"),
        F.count_if((F.col("http_status") == 200) & ~F.col("is_json")).alias("unparsable_pages"),
    )
    per_page = keys.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("copies"))
    pages_per_run = per_page.groupBy("run_id").agg(
        F.count_distinct("slice_no").alias("slices"),
        F.count(F.lit(1)).alias("distinct_pages"),
        F.sum(F.col("copies") - 1).alias("repeated_fetches"),
    )
    missing = missing_of(keys).groupBy("run_id").agg(F.count(F.lit(1)).alias("missing_pages"))
    kept = kept_pages(keys, require_pages=False)
    kept_per_run = keys.join(kept.select("fetch_id"), "fetch_id", "left_semi").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("kept_pages"), F.sum("n_items").alias("items")
    )
    out = fetches.join(pages_per_run, "run_id")
    for part in (missing, kept_per_run):
        out = out.join(part, "run_id", "left")
    return out.select(
        "run_id",
        "slices",
        "fetches",
        "distinct_pages",
        "repeated_fetches",
        "error_pages",
        "unparsable_pages",
        F.coalesce("missing_pages", F.lit(0)).alias("missing_pages"),
        F.coalesce("kept_pages", F.lit(0)).alias("kept_pages"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
    )
