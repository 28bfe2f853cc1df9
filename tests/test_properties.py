"""Properties that hold whatever the data: partitioning, batching, totals."""

import math

from pyspark.sql import functions as F

from salarium.operators import latest, rates, vacancy_rows, year_stats
from salarium.plans import frame, inputs, postings, rate_docs, requests
from salarium.workspace import new_dir
from tests.oracle import spark_rows


def test_repartitioning_changes_nothing(spark, small_dir):
    p = inputs.postings(spark, small_dir, *inputs.POSTING_FIELDS)
    lookup = inputs.rate_lookup(spark, small_dir)
    a = year_stats.salary_by_year(vacancy_rows.frame_rows(p, lookup))
    b = year_stats.salary_by_year(vacancy_rows.frame_rows(p.repartition(17, "area_name"), lookup))
    assert spark_rows(a) == spark_rows(b)


def test_rate_join_keeps_every_posting(spark, small_dir):
    n = inputs.postings(spark, small_dir).count()
    assert frame.monthly_rate_join(spark, small_dir).count() == n


def test_year_counts_sum_to_dated_rows(spark, small_dir):
    total = sum(r["n"] for r in postings.count_by_year(spark, small_dir).collect())
    dated = postings.local_year(spark, small_dir).where("year IS NOT NULL").count()
    assert total == dated


def test_shares_sum_to_one(spark, small_dir):
    shares = [r["share"] for r in postings.city_share_frame(spark, small_dir).collect()]
    assert math.isclose(sum(shares), 1.0)
    pie = [r["share"] for r in postings.share_with_other(spark, small_dir).collect()]
    assert math.isclose(sum(pie), 1.0)


def test_long_undoes_wide(spark, small_dir):
    wide = rate_docs.rates_wide(spark, small_dir)
    back = rates.rates_long(wide).where("rate IS NOT NULL")
    direct = rates.collapse_rates(rate_docs.rates_from_xml(spark, small_dir).select("month", "currency", "rate"))
    direct = direct.where(F.col("currency").isin("USD", "EUR", "KZT", "UAH", "BYR") & (F.col("month") < "2022-07"))
    assert spark_rows(back) == spark_rows(direct.select("month", "currency", "rate"))


def test_upsert_any_batches_any_order(spark, odd_dir):
    p = inputs.postings(spark, odd_dir, *latest.LATEST_COLUMNS)
    once = latest.latest_postings(p)
    path = new_dir(spark, "current_postings_test")
    # Newest loads first, then older ones, in three batches.
    cuts = ["2100-01-01", "2018-01-01", "2012-01-01", "1900-01-01"]
    for i in range(3):
        batch = p.where((F.col("loaded_at") < F.lit(cuts[i]).cast("timestamp_ntz")) & (F.col("loaded_at") >= F.lit(cuts[i + 1]).cast("timestamp_ntz")))
        latest.upsert_latest(path, batch)
    merged = latest.current_postings(spark, path)
    assert spark_rows(merged) == spark_rows(once)
    assert merged.count() == p.select("vacancy_id").distinct().count()


def test_bundle_equals_separate_series(spark, small_dir):
    b = frame.statistics_bundle(spark, small_dir)
    years = b.where("level = 'year'").select(
        "year", "avg_salary", F.col("prof_avg_salary"), F.col("n").alias("vacancies"), F.col("prof_n").alias("prof_vacancies")
    )
    assert spark_rows(years) == spark_rows(frame.frame_year_report(spark, small_dir).select(*years.columns))


def test_rate_join_by_shuffle_gives_the_same_rows(spark, small_dir, monkeypatch):
    p = inputs.postings(spark, small_dir, *inputs.POSTING_FIELDS)
    broadcast = year_stats.salary_by_year(vacancy_rows.frame_rows(p, inputs.rate_lookup(spark, small_dir)))
    want = spark_rows(broadcast)
    # A lookup above the size limit is joined by shuffle instead.
    monkeypatch.setattr(rates, "BROADCAST_MAX_ROWS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = year_stats.salary_by_year(vacancy_rows.frame_rows(p, inputs.rate_lookup(spark, small_dir)))
        assert spark_rows(shuffled) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_request_chunks_change_nothing(spark, small_dir, monkeypatch):
    one_pass = spark_rows(requests.multi_profession_reports(spark, small_dir))
    regional = spark_rows(requests.region_request_reports(spark, small_dir))
    monkeypatch.setattr(requests, "REQUESTS_PER_PASS", 7)
    assert spark_rows(requests.multi_profession_reports(spark, small_dir)) == one_pass
    assert spark_rows(requests.region_request_reports(spark, small_dir)) == regional
