"""Jobs without a SQL statement, checked against plain Python or against
running their parts one by one."""

import collections
import math
import re

from pyspark.sql import functions as F

from salarium.plans import database, frame, harvest, requests, strict
from salarium.settings import FIXED_CURRENCIES
from salarium.sources.tables import read_table


def test_multi_requests_equal_each_report_alone(spark, small_dir):
    got = collections.defaultdict(set)
    for r in requests.multi_profession_reports(spark, small_dir).collect():
        got[r["request_id"]].add((r["profile"], r["year"], r["mean"], r["count"], r["prof_mean"], r["prof_count"]))
    reqs = read_table(spark, small_dir, "report_requests").collect()
    expected_ids = set()
    for q in reqs:
        if q["profession"] is None or q["profile"] not in ("frame", "sql"):
            assert q["request_id"] not in got
            continue
        expected_ids.add(q["request_id"])
        if q["profile"] == "frame":
            alone = frame.frame_year_report(spark, small_dir, pattern=q["profession"]).collect()
            want = {("frame", r["year"], r["avg_salary"], r["vacancies"], r["prof_avg_salary"], r["prof_vacancies"]) for r in alone}
        else:
            alone = database.sql_profession_report(spark, small_dir, term=q["profession"]).collect()
            want = {("sql", r["year"], r["mean"], r["count"], r["mean"], r["count"]) for r in alone}
        assert got[q["request_id"]] == want, q["request_id"]
    assert set(got) == expected_ids


def _to_double(text):
    try:
        x = float(text.strip(" "))
    except (AttributeError, ValueError):
        return None
    return None if math.isnan(x) or math.isinf(x) else x


def test_typed_vacancies_brute_force(spark, odd_dir):
    labels = {code: label for code, label, _ in FIXED_CURRENCIES}
    got = {r["line_no"]: r for r in strict.typed_vacancies(spark, odd_dir).collect()}
    cells = read_table(spark, odd_dir, "vacancy_cells").collect()
    assert len(got) == len(cells)
    for c in cells:
        g = got[c["line_no"]]
        head = (c["published_at"] or "")[:4]
        year = int(head) if len(head) == 4 and head.isdigit() else None
        assert g["year"] == year
        assert g["name"] == c["name"] and g["area_name"] == c["area_name"]
        assert g["salary"]["salary_from"] == _to_double(c["salary_from"])
        assert g["salary"]["salary_to"] == _to_double(c["salary_to"])
        assert g["salary"]["salary_currency"] == labels.get(c["salary_currency"])


def test_harvest_to_salaries_brute_force(spark, small_dir):
    rows = harvest.harvest_recent_postings(spark, small_dir).collect()
    wide = read_table(spark, small_dir, "currency_rates").collect()
    rates = {}
    for w in wide:
        for code in ("USD", "EUR", "KZT", "UAH", "BYR"):
            if w[code] is not None:
                rates[(w["date"], code)] = float(w[code])
    want = collections.Counter()
    for r in rows:
        lo, hi, code = r["salary_from"], r["salary_to"], r["salary_currency"]
        month = None if r["published_at"] is None else r["published_at"][:7]
        rate = 1.0 if code == "RUR" else rates.get((month, code))
        if rate is None or code is None or (lo is None and hi is None):
            salary = None
        elif lo is not None and hi is not None:
            salary = math.floor(rate * (lo + hi) / 2)
        else:
            salary = int(rate * (lo if lo is not None else hi))
        want[(r["name"], salary, r["area_name"], r["published_at"])] += 1
    got = collections.Counter(
        (r["name"], r["salary"], r["area_name"], r["published_at"])
        for r in harvest.harvest_to_salaries(spark, small_dir).collect()
    )
    assert got == want


def test_strict_report_sheets_agree_with_parts(spark, small_dir):
    years = strict.strict_report_years(spark, small_dir)
    cols = years.columns
    alone = strict.salary_by_year_strict(spark, small_dir)
    a = {r["year"]: r["avg_salary"] for r in alone.collect()}
    assert {r["year"]: r["avg_salary"] for r in years.collect()} == a
    assert cols == ["year", "avg_salary", "prof_avg_salary", "vacancies", "prof_vacancies"]
    assert years.where(F.col("vacancies") <= 0).count() == 0


def test_region_requests_equal_each_regional_report_alone(spark, small_dir):
    got = collections.defaultdict(set)
    for r in requests.region_request_reports(spark, small_dir).collect():
        got[r["request_id"]].add(
            (r["profile"], r["region"], r["year"], r["mean"], r["count"], r["prof_mean"], r["prof_count"])
        )
    expected_ids = set()
    for q in read_table(spark, small_dir, "report_requests").collect():
        region = q["region"]
        if q["profession"] is None or q["profile"] not in ("frame", "sql") or not (region or "").strip():
            assert q["request_id"] not in got
            continue
        expected_ids.add(q["request_id"])
        if q["profile"] == "frame":
            alone = frame.region_year_report(spark, small_dir, pattern=q["profession"], region=region).collect()
            want = {
                ("frame", region, r["year"], r["avg_salary"], r["vacancies"], r["prof_avg_salary"], r["prof_vacancies"])
                for r in alone
            }
        else:
            alone = database.sql_profession_report(spark, small_dir, term=q["profession"], region=region).collect()
            want = {("sql", region, r["year"], r["mean"], r["count"], r["mean"], r["count"]) for r in alone}
        assert got[q["request_id"]] == want, q["request_id"]
    assert set(got) == expected_ids


def test_region_report_counts_only_the_region(spark, small_dir):
    # Region names are matched without case or surrounding spaces.
    upper = {r["year"]: r for r in frame.region_year_report(spark, small_dir, region="  МОСКВА ").collect()}
    plain = {r["year"]: r for r in frame.region_year_report(spark, small_dir, region="Москва").collect()}
    assert upper == plain
    p = read_table(spark, small_dir, "postings", "area_name", "published_at")
    moscow = p.where(F.lower(F.col("area_name")) == "москва").where(F.col("published_at").rlike("^[0-9]{4}"))
    want = {r["y"]: r["n"] for r in moscow.groupBy(F.substring("published_at", 1, 4).cast("int").alias("y")).count()
            .withColumnRenamed("count", "n").collect()}
    assert {y: r["vacancies"] for y, r in plain.items()} == want
    assert frame.region_year_report(spark, small_dir, region="no such city").count() == 0


def test_profession_city_report_against_plain_python(spark, small_dir):
    pattern = "Developer|Разработчик"
    rows = frame.normalise_postings(spark, small_dir).collect()
    cities = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        if r["name"] is None or r["area_name"] is None or not re.search(pattern.lower(), r["name"].lower()):
            continue
        cities[r["area_name"]][0] += 1
        cities[r["area_name"]][1] += r["salary"] or 0
    total = sum(n for n, _ in cities.values())
    ok = {c: v for c, v in cities.items() if v[0] * 100 > total}
    by_pay = sorted(ok, key=lambda c: (-(ok[c][1] // ok[c][0]), c))[:10]
    by_size = sorted(ok, key=lambda c: (-ok[c][0], c))[:10]
    want = [
        (i + 1, a, ok[a][1] // ok[a][0], b, ok[b][0] / total)
        for i, (a, b) in enumerate(zip(by_pay, by_size))
    ]
    got = sorted(
        (r["rank"], r["salary_city"], r["avg_salary"], r["share_city"], r["share"])
        for r in frame.profession_city_report(spark, small_dir, pattern=pattern).collect()
    )
    assert len(want) > 0
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert all(math.isclose(g[4], w[4]) for g, w in zip(got, want))
