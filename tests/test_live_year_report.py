"""The streamed year report over restarts, late loads, changed years and a repeated batch.  The offers are made up for the test."""

import glob
import os

from pyspark.sql import functions as F

from salarium.functions import matching
from salarium.operators import latest, vacancy_rows, year_stats
from salarium.settings import DEFAULT_PATTERN
from salarium.streaming.year_report import current_year_report, start_year_report
from salarium.workspace import new_dir

RATES = "month string, currency string, rate double"


def offer(vacancy_id, day, name="Кладовщик", pay=1000.0, published="2019-05-01T10:00:00+0300", currency="RUR"):
    return f"({vacancy_id}L, {name and repr(name) or 'null'}, double('{pay}'), null, '{currency}', null, {published and repr(published) or 'null'}, timestamp_ntz'2022-01-{day:02} 00:00:00')"


PARTS = [
    [offer(1, 5), offer(2, 5, "Аналитик", 500.0), offer(3, 5, published="2018-01-01"), offer(4, 5, None)],
    # A changed year, a changed title, an exact copy, and an earlier load that arrives late.
    [offer(1, 6, published="2020-01-01"), offer(2, 6, pay=700.0), offer(3, 5, published="2018-01-01"), offer(4, 1, "Аналитик", 9.0)],
    # 2018 loses its last vacancy, one has no year any more, one is priced in another currency.
    [offer(3, 7, published=None), offer(5, 1, "IT", "NaN", "2019-05"), offer(4, 9, "Аналитик", 10.0, "2019-05", "USD"), offer(4, 8)],
]


def test_report_equals_that_of_the_latest_loads(spark):
    lookup = spark.createDataFrame([("2019-05", "USD", 60.5)], RATES)
    root = new_dir(spark, "live_test")
    for i, part in enumerate(PARTS):
        rows = spark.sql(f"SELECT * FROM VALUES {', '.join(part)} AS t({', '.join(latest.LATEST_COLUMNS)})")
        rows.to(spark.createDataFrame([], latest.LATEST_SCHEMA).schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        query = start_year_report(spark, f"{root}/landing", f"{root}/report", lookup)
        query.awaitTermination()
        assert sum(p["numInputRows"] for p in query.recentProgress) == len(part)
        if i == 1:  # as after a failure just before the batch was noted as done: it runs again
            done = glob.glob(f"{root}/report/progress/commits/*1*".replace("file:", ""))
            done += glob.glob(f"{root}/report/progress/commits/.*1*".replace("file:", ""))
            assert done
            for path in done:
                os.remove(path)
            start_year_report(spark, f"{root}/landing", f"{root}/report", lookup).awaitTermination()
            changes = spark.read.parquet(f"{root}/report/changes")
            assert changes.count() > changes.select("batch_id", "year").distinct().count()
        landed = latest.latest_postings(spark.read.parquet(f"{root}/landing"))
        priced = vacancy_rows.frame_rows(landed, lookup)
        expected = year_stats.year_report(priced, matching.match_regex(F.col("name"), DEFAULT_PATTERN))
        found = {tuple(r) for r in current_year_report(spark, f"{root}/report").collect()}
        assert found == {tuple(r) for r in expected.collect()}
    assert {year for year, *_ in found} == {2019, 2020}


def test_vacancies_are_merged_without_a_call_for_each(spark):
    """Made-up offers: the stream keeps no state of single vacancies, which cost a Python call each."""
    root = new_dir(spark, "live_test")
    ids = spark.range(5000).selectExpr("id vacancy_id", "'IT' name", "double(id) salary_from", "'RUR' salary_currency", "'2020-01-01' published_at", "timestamp_ntz'2022-01-01 00:00:00' loaded_at")
    ids.to(spark.createDataFrame([], latest.LATEST_SCHEMA).schema).write.parquet(f"{root}/landing")
    query = start_year_report(spark, f"{root}/landing", f"{root}/report", spark.createDataFrame([], RATES))
    query.awaitTermination()
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)
    assert [tuple(r) for r in current_year_report(spark, f"{root}/report").collect()] == [(2020, 2499, 2499, 5000, 5000)]
