"""Continuous ingest of landed API pages into a postings table.

Pages arrive as Parquet files in a landing folder, in fetch order.  A
Structured Streaming query reads them and, per micro-batch:

1. appends the usable pages (with their parsed items) to the landed-pages
   table and rejected pages (error status, unparsable body) to the
   quarantine table, both keyed by fetch_id;
2. recomputes the page rules for every slice the batch touched, from all
   landed pages of those slices, and appends the resulting rows to the
   postings table tagged with the batch id as their version.

A page's keep decision depends only on pages of its own slice, so the
latest version of a slice is always right for what has landed, and once
everything has landed it is the final answer.  All three tables are
append-only; a batch replayed after a failure appends rows with keys that
readers collapse (fetch_id, or version + fetch_id + item position), so
nothing is lost or counted twice.  The checkpoint folder records which
files were committed, so a restart continues after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salarium.operators.harvest import kept_pages, rejected_pages
from salarium.sources.api_pages import ITEMS_TYPE, parse_pages

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("slice_no", T.IntegerType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("date_from", T.TimestampNTZType()),
        T.StructField("date_to", T.TimestampNTZType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

POSTING_COLUMNS = (
    "run_id",
    "slice_no",
    "page_no",
    "name",
    "salary_from",
    "salary_to",
    "salary_currency",
    "area_name",
    "published_at",
)

_LANDED_SCHEMA = (
    f"fetch_id bigint, run_id bigint, slice_no int, page_no int, http_status int, "
    f"is_json boolean, has_pages boolean, reported_pages int, items {ITEMS_TYPE}, batch_id bigint"
)


def _paths(table_dir: str) -> dict[str, str]:
    return {
        "landed": f"{table_dir}/landed_pages",
        "quarantine": f"{table_dir}/quarantine",
        "postings": f"{table_dir}/postings",
    }


def _landed(spark: SparkSession, path: str, slices: DataFrame) -> DataFrame:
    """Landed usable pages of the given (run_id, slice_no) slices, one row
    per fetch_id.  The table is partitioned by run_id, so the semi-join lets
    the scan skip the folders of other runs."""
    pages = spark.read.schema(_LANDED_SCHEMA).parquet(path)
    return pages.join(slices, ["run_id", "slice_no"], "left_semi").dropDuplicates(["fetch_id"])


def ingest_batch(table_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Process one micro-batch of landed pages (see the module notes)."""
    spark = batch.sparkSession
    paths = _paths(table_dir)
    parsed = parse_pages(
        batch, "fetch_id", "run_id", "slice_no", "page_no", "http_status"
    ).withColumn("batch_id", F.lit(batch_id).cast("long"))
    parsed = parsed.persist()
    try:
        _store_batch(spark, paths, parsed, batch_id)
    finally:
        parsed.unpersist()


def _store_batch(spark: SparkSession, paths: dict[str, str], parsed: DataFrame, batch_id: int) -> None:
    rejected_pages(parsed).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
        paths["quarantine"]
    )
    good = parsed.where((F.col("http_status") == 200) & F.col("is_json"))
    good.write.mode("append").partitionBy("run_id").parquet(paths["landed"])
    touched = good.select("run_id", "slice_no").distinct()
    landed = _landed(spark, paths["landed"], touched)
    kept = kept_pages(landed, require_pages=False).select("fetch_id")
    bodies = landed.join(kept, "fetch_id", "left_semi")
    rows = bodies.select(
        "fetch_id", "run_id", "slice_no", "page_no", F.posexplode("items").alias("item_pos", "it")
    ).select(
        F.lit(batch_id).cast("long").alias("version"),
        "fetch_id",
        "item_pos",
        "run_id",
        "slice_no",
        "page_no",
        F.col("it.name").alias("name"),
        F.col("it.salary.from").alias("salary_from"),
        F.col("it.salary.to").alias("salary_to"),
        F.col("it.salary.currency").alias("salary_currency"),
        F.col("it.area.name").alias("area_name"),
        F.col("it.published_at").alias("published_at"),
    )
    # A touched slice whose pages are all dropped still needs a new version,
    # so that older rows of the slice stop counting.
    marker = touched.select(
        F.lit(batch_id).cast("long").alias("version"),
        F.lit(None).cast("long").alias("fetch_id"),
        F.lit(None).cast("int").alias("item_pos"),
        "run_id",
        "slice_no",
        *(F.lit(None).cast(t).alias(c) for c, t in (
            ("page_no", "int"), ("name", "string"), ("salary_from", "double"), ("salary_to", "double"),
            ("salary_currency", "string"), ("area_name", "string"), ("published_at", "string"),
        )),
    )
    rows.unionByName(marker).write.mode("append").parquet(paths["postings"])


def start_harvest_ingest(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1000
) -> StreamingQuery:
    """Start the ingest over everything landed so far and stop when done
    (``availableNow``); calling it again later continues from the checkpoint.
    A backlog is worked off in batches of at most ``files_per_batch`` files."""
    source = spark.readStream.schema(PAGES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    return (
        source.writeStream.foreachBatch(lambda df, bid: ingest_batch(table_dir, df, bid))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_postings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The postings table as of the last committed batch: per slice, the
    rows of its latest version, replayed rows collapsed."""
    rows = spark.read.parquet(_paths(table_dir)["postings"])
    latest = rows.groupBy("run_id", "slice_no").agg(F.max("version").alias("version"))
    current = rows.join(latest, ["run_id", "slice_no", "version"], "left_semi")
    return (
        current.where(F.col("fetch_id").isNotNull())
        .dropDuplicates(["version", "fetch_id", "item_pos"])
        .select(*POSTING_COLUMNS)
    )


def quarantined_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rejected pages with their reason, one row per fetch_id."""
    return spark.read.parquet(_paths(table_dir)["quarantine"]).dropDuplicates(["fetch_id"])
