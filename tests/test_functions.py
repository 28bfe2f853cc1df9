"""Known values and edge cases of the column functions and small operators.

Inputs are small rows built here, including odd ones (nulls, NaN, bad
dates, unknown codes).
"""

import math

import pytest
from pyspark.sql import functions as F

from salarium.functions import dates, formatting, matching, money, text
from salarium.operators import city_stats, harvest, rates, vacancy_rows, year_stats
from salarium.sources.rate_docs import rates_from_xml


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_currency_label(spark):
    got = one(spark, money.currency_label(F.col("c")), "c string", [("AZN",), ("USD",), ("RUR",), ("usd",), (None,), ("BYN",)])
    assert got == ["Манаты", "Доллары", "Рубли", None, None, None]


def test_fixed_rate_is_double(spark):
    got = one(spark, money.fixed_rate(F.col("c")), "c string", [("EUR",), ("UZS",), ("XXX",)])
    assert got == [59.90, 0.0055, None]


@pytest.mark.parametrize(
    "lo,hi,code,want",
    [("10", "20", "RUR", 15), ("10.5", "20.4", "RUR", 15), ("10", "30", "EUR", 1198),
     ("100", "150", "RUR", 125), ("NA", "150", "RUR", None), ("от 5000", "6000", "RUR", None),
     ("2300.0", "3900.0", "ZZZ", None), (" 100 ", "150", "RUR", 125), ("nan", "1", "RUR", None)],
)
def test_salary_strict(spark, lo, hi, code, want):
    df = spark.createDataFrame([(lo, hi, code)], "salary_from string, salary_to string, salary_currency string")
    assert df.select(vacancy_rows.strict_salary(df)).first()[0] == want


@pytest.mark.parametrize("tz", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_local_year_ignores_offset(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        rows = [("2000-01-01T10:00:00+00",), ("2022-12-12T16:23:11+03",), ("2022-01-01T00:30:00+0300",),
                ("abcd-01",), (None,), ("202",)]
        assert one(spark, dates.local_year(F.col("d")), "d string", rows) == [2000, 2022, 2022, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_month_and_year_of_month(spark):
    rows = [("2021-13-45T25:00:00+0300",), ("2020-06-08",), ("2019-02",), (None,), ("20",)]
    months = one(spark, dates.month_key(F.col("d")), "d string", rows)
    assert months == ["2021-13", "2020-06", "2019-02", None, "20"]
    years = one(spark, dates.year_of_month(dates.month_key(F.col("d"))), "d string", rows)
    assert years == [None, "2020", "2019", None, None]


def test_monthly_conversion_edges(spark):
    # Rates exist for 2022-01 only: USD 75.5 and BYR null.
    lookup = rates.checked_lookup(
        spark.createDataFrame([("2022-01", "USD", 75.5), ("2022-01", "BYR", None)], "month string, currency string, rate double")
    )
    cases = [
        (100.0, 151.0, "RUR", "2022-01", 125), (100.0, None, "USD", "2022-01", 7550),
        (None, 101.0, "USD", "2022-01", 7625), (100.0, 101.0, "USD", "2022-01", 7587),
        (None, None, "RUR", "2022-01", None), (100.0, 200.0, None, "2022-01", None),
        (100.0, 200.0, "GEL", "2022-01", None), (100.0, 200.0, "BYR", "2022-01", None),
        (100.0, 200.0, "USD", "2022-02", None), (100.0, 200.0, "RUR", "2022-02", 150),
        (float("nan"), 200.0, "RUR", "2022-02", 200),
    ]
    df = spark.createDataFrame(
        [(i, lo, hi, c, f"{m}-10T00:00:00+0300", "x", "y") for i, (lo, hi, c, m, _) in enumerate(cases)],
        "vacancy_id long, salary_from double, salary_to double, salary_currency string, published_at string, name string, area_name string",
    )
    got = {r["vacancy_id"]: r["salary"] for r in vacancy_rows.normalised_postings(df, lookup, "vacancy_id").collect()}
    assert [got[i] for i in range(len(cases))] == [c[-1] for c in cases]


def test_conflicting_rates_fail(spark):
    df = spark.createDataFrame([("2009-01", "USD", 40.5), ("2009-01", "USD", 36.2), ("2009-01", "EUR", None),
                                ("2009-01", "EUR", 36.4)], "month string, currency string, rate double")
    with pytest.raises(rates.ConflictingRatesError):
        rates.checked_lookup(df)
    ok = rates.checked_lookup(df.where("rate IS NULL OR rate <> 36.2"))
    assert sorted(r["rate"] for r in ok.collect()) == [36.4, 40.5]


def test_salary_sql_single_precision(spark):
    df = spark.createDataFrame([(100.1, 200.3, 75.53)], "lo double, hi double, r double")
    got = df.select(money.salary_sql(F.col("lo"), F.col("hi"), F.col("r"))).first()[0]
    import numpy as np

    mid = np.float32((float(np.float32(100.1)) + float(np.float32(200.3))) / 2)
    assert got == int(float(mid) * float(np.float32(75.53)))


MATCH_CASES = [
    ("Программист", "Программист", True, True, True),
    ("Ведущий программист", "Программист", False, True, False),
    ("Программист 1С", "Программист", True, True, False),
    ("junior developer", "Developer", False, True, True),
    ("junior developer", "dev_loper", False, False, True),
    ("Security officer", "IT", False, True, False),
    (None, "IT", False, False, False),
    ("a\\b", "a\\b", True, False, True),
    ("Sales 100%", "100%", True, True, True),
]


@pytest.mark.parametrize("name,term,contains,regex,suffix", MATCH_CASES)
def test_matching_rules(spark, name, term, contains, regex, suffix):
    df = spark.createDataFrame([(name,)], "name string")
    row = df.select(
        matching.match_contains(F.col("name"), term),
        matching.match_regex(F.col("name"), term) if "\\" not in term else F.lit(False),
        matching.match_suffix(F.col("name"), term),
    ).first()
    assert tuple(row) == (contains, regex, suffix)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "year int, area_name string, salary long, name string")


def test_means_per_profile(spark):
    rows = _rows(spark, [(2020, "a", 100, "x"), (2020, "a", 201, "x"), (2020, "a", None, "x")])
    frame = year_stats.salary_by_year(rows).first()
    assert frame["avg_salary"] == 100
    strict = year_stats.salary_by_year(rows.where("salary IS NOT NULL")).first()
    assert strict["avg_salary"] == 150
    sql = year_stats.rounded_year_stats(rows).first()
    assert (sql["mean"], sql["count"]) == (151.0, 2)
    single = _rows(spark, [(2021, "a", None, "x")])
    assert year_stats.salary_by_year(single).first()["avg_salary"] == 0
    s = year_stats.rounded_year_stats(single).first()
    assert (s["mean"], s["count"]) == (None, 0)


@pytest.mark.parametrize("n,total,strict,frame", [(1, 199, True, False), (2, 200, True, False), (3, 200, True, True)])
def test_city_thresholds(spark, n, total, strict, frame):
    rows = [(2020, "edge", 1, "x")] * n + [(2020, f"c{i}", 1, "x") for i in range(total - n)]
    df = _rows(spark, rows)
    s = city_stats.strict_share(df).where(city_stats.strict_qualifies()).where("area_name = 'edge'").count()
    f = city_stats.frame_share(df).where(city_stats.frame_qualifies()).where("area_name = 'edge'").count()
    assert (bool(s), bool(f)) == (strict, frame)


def test_fill_years_keeps_outside_and_nulls(spark):
    stats = spark.createDataFrame([(1999, 5, 1), (2004, None, 0)], "year int, mean long, count long")
    out = {r["year"]: (r["mean"], r["count"]) for r in year_stats.fill_years(spark, stats, 2003, 2006).collect()}
    assert out == {1999: (5, 1), 2003: (0, 0), 2004: (None, 0), 2005: (0, 0), 2006: (0, 0)}


def test_profession_or_zeros(spark):
    rows = _rows(spark, [(2020, "a", 100, "Программист"), (2021, "a", 50, "Курьер")])
    m = matching.match_contains(F.col("name"), "Программист")
    assert sorted(tuple(r) for r in year_stats.profession_or_zeros(rows, m).collect()) == [(2020, 100, 1)]
    none = matching.match_contains(F.col("name"), "Пилот")
    assert sorted(tuple(r) for r in year_stats.profession_or_zeros(rows, none).collect()) == [(2020, 0, 0), (2021, 0, 0)]


@pytest.mark.parametrize(
    "raw,want",
    [("<p>a   <b>b</b></p>", ["a b"]), ("a\r\n\n b ", ["a", "", "b"]), ("x<a\nb>y", ["x<a", "b>y"]),
     ("1 < 2 > 0 &amp;", ["1 0 &amp;"]), ("a  b\x1fc", ["a b c"]), (None, None)],
)
def test_clean_lines(spark, raw, want):
    assert one(spark, text.clean_lines(F.col("t")), "t string", [(raw,)]) == [want]


def test_strip_tags_keeps_entities(spark):
    assert one(spark, text.strip_tags(F.col("t")), "t string", [("1 < 2 > 0 &amp;",)]) == ["1  0 &amp;"]


def test_complete_rows(spark):
    df = spark.createDataFrame([("1", "", "3"), ("1", "2", None), ("1", " ", "3"), ("1", "NA", "3")], "a string, b string, c string")
    assert [tuple(r) for r in vacancy_rows.complete_rows(df).collect()] == [("1", " ", "3"), ("1", "NA", "3")]
    empty = spark.createDataFrame([], "a string")
    assert vacancy_rows.input_check(empty).first()["status"] == "empty"
    assert vacancy_rows.input_check(df.where("b = ''")).first()["status"] == "no_complete_rows"


def test_rate_document(spark):
    # A made-up rate document with one entry, and one without entries.
    body = ('<?xml version="1.0" encoding="windows-1251"?><ValCurs Date="30.12.2002" name="x">'
            "<Valute ID=\"R1\"><NumCode>398</NumCode><CharCode>KZT</CharCode><Nominal>100</Nominal>"
            "<Name>t</Name><Value>20,5000</Value></Valute></ValCurs>")
    docs = spark.createDataFrame([(1, "2003-01", body), (2, "2003-02", '<ValCurs Date="01.02.2003"></ValCurs>')],
                                 "doc_id long, month string, body string")
    got = [tuple(r) for r in rates_from_xml(docs).collect()]
    assert got == [(1, "2003-01", "KZT", 0.205)]


def test_month_spine(spark):
    months = [r["month"] for r in rates.month_spine(spark).orderBy("month").collect()]
    assert len(months) == 234 and months[0] == "2003-01" and months[-1] == "2022-06"
    dates_ = rates.month_spine(spark, "2003-01", "2003-03", include_end=True).collect()
    assert [r["request_date"] for r in dates_] == ["01/01/2003", "01/02/2003", "01/03/2003"]


def test_harvest_slices(spark):
    m = harvest.harvest_slices(spark, "2022-06-06 10:15:42", hours=48, max_rows=10_000)
    slices = m.groupBy("slice_no").agg(F.min("date_from").alias("a"), F.min("date_to").alias("b")).collect()
    assert len(slices) == 5 and m.count() == 100
    widths = {(r["b"] - r["a"]).total_seconds() for r in slices}
    assert widths == {36_000.0}


def _page(fid, slice_no, page, pages, status=200, body=None):
    # A made-up API page.
    body = body if body is not None else f'{{"items": [{{"name": "p{page}", "salary": null}}], "pages": {pages}}}'
    return (fid, 1, slice_no, page, status, body)


def test_harvest_page_rule(spark):
    rows = [_page(10 + p, 0, p, 2) for p in range(4)] + [_page(30, 1, 0, 1), _page(31, 1, 0, 1)]
    rows += [_page(40, 2, 0, 3, body='{"items": [{"name": "x"'), _page(41, 2, 1, 3, status=403, body='{"errors": []}')]
    pages = spark.createDataFrame(rows, "fetch_id long, run_id long, slice_no int, page_no int, http_status int, body string")
    pages = pages.withColumn("date_from", F.lit(None).cast("timestamp_ntz")).withColumn("date_to", F.lit(None).cast("timestamp_ntz"))
    kept = sorted((r["slice_no"], r["page_no"], r["fetch_id"]) for r in harvest.harvest_pages(pages).collect())
    assert kept == [(0, 0, 10), (0, 1, 11), (1, 0, 30)]
    missing = sorted((r["slice_no"], r["page_no"]) for r in harvest.missing_pages(pages).collect())
    assert missing == [(2, 0)]


def test_percent_text_and_comma(spark):
    shares = [(0.07,), (0.4581,), (0.1,), (0.0,), (1.0,)]
    assert one(spark, formatting.percent_text(F.col("s")), "s double", shares) == ["7.0%", "45.81%", "10.0%", "0.0%", "100.0%"]
    assert one(spark, formatting.percent_comma(F.col("s")), "s double", shares[:2]) == ["7,00%", "45,81%"]


def test_share_with_other_sums_to_one(spark):
    top = spark.createDataFrame([(1, "a", 0.25), (2, "b", 0.125)], "rank int, area_name string, share double")
    out = {r["label"]: r["share"] for r in city_stats.share_with_other(top).collect()}
    assert out["Другие"] == 0.625 and math.isclose(sum(out.values()), 1.0)
