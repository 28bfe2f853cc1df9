"""The yearly salary report, kept up to date while postings land.

A stored table remembers, for each vacancy, its latest load and what that adds
to the report.  When a later load arrives, the old share is taken out and the
new one put in, also where the year, the title or the salary changed; an
earlier load that arrives late changes nothing.  A batch is merged with the
buckets of that table that hold its vacancies; no landed posting is read again.

Each batch appends its changes, summed by year, to the stored sheet under its
batch number.  A batch that Spark repeats after a failure makes the same
changes under the same number, and readers count them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salarium.functions import matching
from salarium.functions.dates import local_year
from salarium.operators.latest import LATEST_COLUMNS, LATEST_SCHEMA, ORDER
from salarium.operators.vacancy_rows import frame_salary, priced_postings
from salarium.operators.year_stats import floored_mean
from salarium.settings import DEFAULT_PATTERN
from salarium.sources.buckets import merge_into_buckets
from salarium.sources.store import append_table

_SHARE = "struct<year: int, salary: bigint, matched: int>"
_TYPES = dict(field.split() for field in LATEST_SCHEMA.split(", "))
#: Each vacancy's latest load, what it adds to the report, and what the vacancy added before the last merge.
_STORED = f"vacancy_id bigint, load struct<{', '.join(f'{c}: {_TYPES[c]}' for c in ORDER)}, share: {_SHARE}>, before {_SHARE}, landed boolean"
_CHANGES = "year int, vacancies long, salary_sum long, prof_vacancies long, prof_salary_sum long"


def _loads(postings: DataFrame, lookup: DataFrame, pattern: str) -> DataFrame:
    """Each landed posting as vacancy_id and ``load``, which sorts by its place among the loads and ends with its share."""
    share = F.struct(
        local_year(F.col("published_at")).alias("year"),
        F.coalesce(frame_salary(), F.lit(0)).cast("long").alias("salary"),
        matching.match_regex(F.col("name"), pattern).cast("int").alias("matched"),
    )
    return priced_postings(postings, lookup).select("vacancy_id", F.struct(*ORDER, share.alias("share")).alias("load"), F.lit(True).alias("landed"))


def _latest_loads(rows: DataFrame) -> DataFrame:
    """The latest load of each vacancy, beside the share of the one stored so far."""
    best = rows.groupBy("vacancy_id").agg(F.max("load").alias("load"), F.max(F.when(~F.col("landed"), F.col("load.share"))).alias("before"))
    return best.withColumn("landed", F.lit(False))


def _merge_loads(loads: DataFrame, batch_id: int, report_dir: str) -> None:
    """Merge a batch into the stored loads, and append what this changes to the sheet."""
    loads.persist()  # read for its buckets, then for its rows
    merged, *_ = merge_into_buckets(f"{report_dir}/loads", loads, "vacancy_id", _STORED, _latest_loads, turn=batch_id)
    changed = merged.select("load.share", "before").where("NOT share <=> before")
    shares = changed.select(F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), "share.*"), F.struct(F.lit(-1).alias("sign"), "before.*")
    )).alias("part")).select("part.*")
    sums = shares.where("year IS NOT NULL").groupBy("year").agg(
        F.sum("sign").alias("vacancies"),
        F.sum(F.expr("sign * salary")).alias("salary_sum"),
        F.sum(F.expr("sign * matched")).alias("prof_vacancies"),
        F.sum(F.expr("sign * matched * salary")).alias("prof_salary_sum"),
    )
    append_table(sums.coalesce(1).withColumn("batch_id", F.lit(batch_id).cast("long")), f"{report_dir}/changes")
    loads.unpersist()


def start_year_report(
    spark: SparkSession,
    landing_dir: str,
    report_dir: str,
    lookup: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Bring the report in ``report_dir`` up to date with the postings landed in ``landing_dir``, then stop.

    Called again, it goes on from its progress, which lies in ``report_dir``
    as well.  ``lookup`` has the checked monthly rates; it and ``pattern``
    belong to the report and stay the same for its life.  A backlog is worked
    off in batches of at most ``files_per_batch`` files.
    """
    landed = spark.readStream.schema(LATEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    return (
        _loads(landed.select(*LATEST_COLUMNS), lookup, pattern)
        .writeStream.foreachBatch(lambda df, batch_id: _merge_loads(df, batch_id, report_dir))
        .outputMode("append")
        .option("checkpointLocation", f"{report_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )


def current_year_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The stored sheet: (year, avg_salary, prof_avg_salary, vacancies, prof_vacancies).

    A year that has lost its last vacancy has no row.
    """
    changes = spark.read.schema(f"{_CHANGES}, batch_id long").parquet(f"{report_dir}/changes")
    sheet = changes.dropDuplicates(["batch_id", "year"]).groupBy("year").agg(
        *(F.sum(c).alias(c) for c in ("vacancies", "salary_sum", "prof_vacancies", "prof_salary_sum"))
    )
    return sheet.where("vacancies > 0").select(
        "year",
        floored_mean(F.col("salary_sum"), F.col("vacancies")).alias("avg_salary"),
        floored_mean(F.col("prof_salary_sum"), F.col("prof_vacancies")).alias("prof_avg_salary"),
        "vacancies",
        "prof_vacancies",
    )
