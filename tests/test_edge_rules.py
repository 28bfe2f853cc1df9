"""Rules that decide in rare cases: repeated fetches, odd number text, new
currencies and very large sums."""

import json
import os
import subprocess
import sys
from datetime import datetime

from pyspark.sql import functions as F

from salarium.functions.money import floor_div, text_to_double
from salarium.operators.harvest import harvest_pages
from salarium.operators.rates import attach_monthly_rate, stored_rate_lookup


def test_later_fetch_of_a_page_does_not_cut_its_slice(spark):
    day = datetime(2022, 7, 1)
    # (fetch, page, pages reported): page 1 is fetched again and then reports fewer pages.
    fetches = [(1, 0, 3), (2, 1, 3), (3, 2, 3), (4, 1, 1)]
    rows = [
        (fetch, 1, 0, page, day, day, day, 200, json.dumps({"items": [], "found": 0, "pages": n, "per_page": 100, "page": page}))
        for fetch, page, n in fetches
    ]
    pages = spark.createDataFrame(
        rows,
        "fetch_id long, run_id long, slice_no int, page_no int, date_from timestamp, date_to timestamp, "
        "fetched_at timestamp, http_status int, body string",
    )
    assert sorted(r["fetch_id"] for r in harvest_pages(pages).collect()) == [1, 2, 3]


def test_only_number_text_is_a_number(spark):
    texts = ["100d", "100f", "1e3", "10.5", " 7 ", "-3", ".5", "NaN", "Infinity", "", "0x1p3", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(text_to_double(F.col("t"))).collect()]
    assert got == [None, None, 1000.0, 10.5, 7.0, -3.0, 0.5, None, None, None, None, None]


def test_floored_mean_is_exact_beyond_double_precision(spark):
    pairs = [(50003999999449956, 999999999989), (-7, 2), (7, 2), (0, 3)]
    rows = spark.createDataFrame(pairs, "total long, n long")
    got = rows.select(floor_div(F.col("total"), F.col("n"))).collect()
    assert [r[0] for r in got] == [total // n for total, n in pairs]


def test_every_currency_of_the_rate_table_prices_postings(spark):
    rates = spark.createDataFrame([("2020-01", 60.0, 25.0)], "date string, USD float, BYN float")
    postings = spark.createDataFrame([("2020-01-05", "BYN"), ("2020-01-06", "USD")], "published_at string, salary_currency string")
    priced = attach_monthly_rate(postings, stored_rate_lookup(rates))
    assert {r["salary_currency"]: r["rate"] for r in priced.collect()} == {"BYN": 25.0, "USD": 60.0}


def test_plain_local_session_can_checkpoint():
    code = (
        "from pyspark.sql import SparkSession\n"
        "from salarium.workspace import checkpointed\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert checkpointed(spark.range(5)).count() == 5\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", code], cwd=root, env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, timeout=120)
    assert run.returncode == 0, run.stderr[-2000:]
