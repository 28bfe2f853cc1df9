"""Stored tables that grow by merging: batches in any order give the same table."""

from pyspark.sql import functions as F

from salarium.operators import harvest, history, latest
from salarium.sources.buckets import bucket_folders
from salarium.workspace import new_dir

SCHEMA = (
    "vacancy_id long, name string, salary_from double, salary_to double, salary_currency string, "
    "area_name string, published_at string, loaded_at timestamp_ntz"
)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_late_load_splits_a_version(spark):
    """Offers made up for the test: A, A again, and B between them, which lands last."""
    load = lambda day, name: spark.range(1).selectExpr(
        "7L vacancy_id", f"'{name}' name", "double('NaN') salary_from", "null salary_to", "'RUR' salary_currency",
        "null area_name", "'2020-01-01' published_at", f"timestamp_ntz'2020-01-0{day} 00:00:00' loaded_at",
    ).to(spark.createDataFrame([], SCHEMA).schema)
    path = new_dir(spark, "history_test")
    history.merge_history(path, load(1, "A").union(load(3, "A")))
    history.merge_history(path, load(3, "A"))
    assert history.stored_history(spark, path).count() == 1
    history.merge_history(path, load(2, "B"))
    merged = history.stored_history(spark, path).collect()
    found = sorted((r["valid_from"].day, r["name"], r["valid_to"] and r["valid_to"].day) for r in merged)
    assert found == [(1, "A", 2), (2, "B", 3), (3, "A", None)]


def test_runs_merge_in_any_order(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/api_pages.parquet")
    odd, even = pages.where("run_id % 2 = 1"), pages.where("run_id % 2 = 0")
    tables = []
    for batches in ([pages], [odd, even, odd]):
        path = new_dir(spark, "merge_test")
        for batch in batches:
            harvest.merge_sightings(path, batch)
        tables.append(harvest.current_sightings(spark, path))
    assert rows(tables[0]) == rows(tables[1])
    assert tables[0].agg(F.count("*") == F.count_distinct("vacancy_id")).first()[0]


def files(spark, path):
    return {b: set(spark.read.parquet(folder).inputFiles()) for b, folder in bucket_folders(spark, path).items()}


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, small_dir):
    postings = spark.read.parquet(f"{small_dir}/postings.parquet").select(*latest.LATEST_COLUMNS)
    path = new_dir(spark, "bucket_test")
    latest.upsert_latest(path, postings, buckets=16)
    before = files(spark, path)
    one = postings.orderBy("vacancy_id").limit(1)
    later = one.withColumn("loaded_at", F.lit("2100-01-01").cast("timestamp_ntz")).withColumn("name", F.lit("Later"))
    latest.upsert_latest(path, later)
    latest.upsert_latest(path, postings.limit(0))
    after = files(spark, path)
    assert len(before) == len(after) == 16 and sum(before[b] != after[b] for b in before) == 1
    assert rows(latest.current_postings(spark, path)) == rows(latest.latest_postings(postings.unionByName(later)))


def test_an_empty_first_batch_makes_an_empty_table(spark, small_dir):
    path = new_dir(spark, "bucket_test")
    latest.upsert_latest(path, spark.read.parquet(f"{small_dir}/postings.parquet").limit(0))
    assert latest.current_postings(spark, path).isEmpty()


def test_a_merge_writes_each_load_of_the_history_once(spark, small_dir):
    postings = spark.read.parquet(f"{small_dir}/postings.parquet").select(*latest.LATEST_COLUMNS)
    path = new_dir(spark, "history_test")
    history.merge_history(path, postings.unionByName(postings))
    written = spark.read.schema("vacancy_id long").option("recursiveFileLookup", "true").parquet(path)
    assert written.count() == latest.clean_bounds(postings).distinct().count()
    history.merge_history(path, postings.limit(50))
    assert rows(history.stored_history(spark, path)) == rows(history.versions(postings))
