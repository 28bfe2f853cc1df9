"""Market and repair reports against plain Python.  Offers and pages that a test builds are made up for it."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salarium.operators import coverage, effects, outliers, pay_trends, rates, spread, survival, titles
from salarium.operators.history import versions
from salarium.operators.latest import LATEST_SCHEMA
from salarium.plans import market, repairs
from tests.oracle import assert_same, connect

FRAME = "year int, name string, area_name string, salary long"


def test_reports_equal_their_sql(spark, small_dir):
    con = connect(small_dir)
    for job, sql in (
        (market.constant_mix_salary_index, market.CONSTANT_MIX_SALARY_INDEX_SQL),
        (market.offer_change_curve, market.OFFER_CHANGE_CURVE_SQL),
        (market.profession_directory, market.PROFESSION_DIRECTORY_SQL),
        (repairs.salaries_at_last_known_rate, repairs.SALARIES_AT_LAST_KNOWN_RATE_SQL),
        (repairs.harvest_coverage_gaps, repairs.HARVEST_COVERAGE_GAPS_SQL),
        (repairs.mistyped_salaries, repairs.MISTYPED_SALARIES_SQL),
    ):
        assert_same(job(spark, small_dir), con, sql)


def test_rolling_quartiles_stay_within_one_percent_of_the_ranks(spark):
    pick = random.Random(1)
    rows = [(f"20{20 + m // 12}-{m % 12 + 1:02}-05", pick.choice(["A", "B", None]), int(pick.lognormvariate(11, 0.7))) for m in (0, 1, 2, 14) for _ in range(6000)]
    odd = [("2020-13-01", "A", 1), (None, "A", 1), ("2020-01-01", "A", None), ("text", None, 5)]
    summaries = pay_trends.monthly_summaries(spark.createDataFrame(rows + odd, "published_at string, area_name string, salary long"))
    assert summaries.count() == 4 * 3  # two cities and the total
    found = pay_trends.rolling_quartiles(summaries, 3).collect()
    windows = defaultdict(list)
    for published, city, salary in rows:
        month = int(published[:4]) * 12 + int(published[5:7]) - 1
        for m in range(month, min(month + 3, 2021 * 12 + 3)):
            for key in {("total", None), ("city", city)} - {("city", None)}:
                windows[key[0], f"{m // 12}-{m % 12 + 1:02}", key[1]].append(salary)
    assert {(r["level"], r["month"], r["area_name"]): r["n"] for r in found} == {k: len(v) for k, v in windows.items()}
    for r in found:
        own = windows[r["level"], r["month"], r["area_name"]]
        for p, value in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert sum(s < value for s in own) <= (p + 0.01) * len(own) and sum(s <= value for s in own) >= (p - 0.01) * len(own)


def test_index_is_unmoved_by_shifts_between_cities(spark):
    year = lambda y, pay, rich, poor: [(y, " Cook ", "Rich", pay * 3)] * rich + [(y, "cook", "Poor", pay)] * poor
    rows = [*year(2001, 100, 1, 5), *year(2002, 100, 9, 2), *year(2004, 200, 1, 1), (2005, "Cook", "New", 7), (2006, None, "New", 7), (2007, "Cook", "New", 0)]
    found = pay_trends.constant_mix_index(spark.createDataFrame(rows, FRAME)).orderBy("year").collect()
    assert [(r["year"], r["base_year"], r["cells"], round(r["index"], 6)) for r in found] == [
        (2001, 2001, 0, 100.0), (2002, 2001, 2, 100.0), (2004, 2001, 2, 200.0), (2005, 2005, 0, 100.0),
    ]


def test_change_curve_counts_offers_that_still_stand(spark, small_dir):
    postings = spark.read.parquet(f"{small_dir}/postings.parquet")
    offers, last = versions(postings).collect(), postings.agg(F.max("loaded_at")).first()[0]
    ages = [(((r["valid_to"] or last) - r["valid_from"]) // dt.timedelta(days=1), r["valid_to"] is not None, "а" in (r["name"] or "")) for r in offers]
    left, prof_left, expected = 1.0, 1.0, []
    for day in sorted({a for a, changed, _ in ages if changed}):
        n, pn = sum(a >= day for a, *_ in ages), sum(a >= day and m for a, _, m in ages)
        c, pc = sum(a == day and ch for a, ch, _ in ages), sum(a == day and ch and m for a, ch, m in ages)
        left, prof_left = left * (1 - c / n), prof_left * (1 - pc / pn if pn else 1)
        expected.append((day, n, c, round(left, 9), pn, pc, round(prof_left, 9)))
    found = survival.change_curve(versions(postings), last, F.col("name").contains("а")).orderBy("day").collect()
    assert expected and [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in found] == expected


def test_ten_thousand_terms_in_one_pass(spark):
    pick = random.Random(4)
    word = lambda n: "".join(pick.choices("абв+%_ ", k=n))
    names = sorted({word(pick.randrange(1, 40)) for _ in range(300)} | {"", "C++", "ц" * 3000})
    terms = sorted({word(pick.randrange(2, 9)) for _ in range(16_000)} | {"C++", "+", "ц" * 2999, names[5]} - {""})
    assert len(terms) > 8_000
    found = titles.contained_terms(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(t,) for t in terms], "term string"))
    assert Counter(map(tuple, found.collect())) == Counter((n, t) for n in names for t in terms if t in n)


@pytest.mark.parametrize("most_rows", [10**6, 0])
def test_places_of_titles_are_never_broadcast(spark, monkeypatch, tmp_path, most_rows):
    """Long titles that begin alike: few rows, whose places and parts are far more than a broadcast may hold."""
    monkeypatch.setattr(titles, "BROADCAST_MAX_ROWS", most_rows)
    pick = random.Random(8)
    names = ["Повар", "Повар / смена", *{"Повар / " + " ".join(pick.choices(["склад", "опыт", "смена", "график"], k=pick.randrange(20, 50))) for _ in range(60)}]
    spark.createDataFrame([(n,) for n in names], "name string").write.parquet(f"{tmp_path}/names")
    stored = spark.read.parquet(f"{tmp_path}/names")
    found = titles.contained_terms(stored, stored.withColumnRenamed("name", "term"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "HashJoin [head" in line or "MergeJoin [head" in line]
    assert joins and all(("BuildRight" in line) if most_rows else ("SortMergeJoin" in line) for line in joins)
    assert Counter(map(tuple, found.collect())) == Counter((n, t) for n in names for t in names if t in n)


def test_last_known_rate_is_never_later_nor_too_old(spark):
    schema = "month string, currency string, rate double"
    stored = spark.createDataFrame([("2020-01", "USD", 60.0), ("2020-11", "USD", 75.0), ("2020-01", "RUR", 5.0), ("2020-1", "EUR", 1.0)], schema)
    quoted = spark.createDataFrame([("2020-01", "USD", 61.0), ("2020-03", "USD", 62.0), ("2021-01", "GEL", 25.0)], schema)
    found = {(r["month"], r["currency"]): (r["rate"], r["rate_month"], r["rate_source"]) for r in rates.carried_rates(stored, quoted, 2).collect()}
    january, march, november = (60.0, "2020-01", "stored"), (62.0, "2020-03", "document"), (75.0, "2020-11", "stored")
    assert found == {
        ("2020-01", "USD"): january, ("2020-02", "USD"): january,
        **{(f"2020-{m:02}", "USD"): march for m in (3, 4, 5)}, **{(m, "USD"): november for m in ("2020-11", "2020-12", "2021-01")},
        **{(f"2021-{m:02}", "GEL"): (25.0, "2021-01", "document") for m in (1, 2, 3)},
    }


def test_gaps_between_complete_slices(spark):
    """Run 1 covers 0-4 and fails 4-8, run 2 covers 3-5 and 5-6; 10 to 12 fails twice, 8 to 10 was never asked for."""
    slices = [(1, 0, 0, 4, True), (1, 1, 4, 8, False), (2, 0, 3, 5, True), (2, 1, 5, 6, True), (2, 2, 10, 12, False), (3, 0, 11, 12, False), (3, 1, 12, 15, True), (3, 2, 9, 9, False)]
    at = lambda hour: dt.datetime(2022, 1, 1, 20) + dt.timedelta(hours=hour)
    rows = [(run, no, 0, at(a), at(b), 200 if good else 500, True, good, 1 if good else None) for run, no, a, b, good in slices]
    schema = "run_id long, slice_no int, page_no int, date_from timestamp_ntz, date_to timestamp_ntz, http_status int, is_json boolean, has_pages boolean, reported_pages int"
    pages = spark.createDataFrame(rows, schema).withColumn("fetch_id", F.monotonically_increasing_id())
    found = sorted(map(tuple, coverage.coverage_gaps(pages).collect()))
    assert found == [(at(6), at(12), 3)]
    assert sorted(map(tuple, coverage.coverage_gaps(pages.where("run_id = 1")).collect())) == [(at(4), at(8), 1)]
    assert coverage.coverage_gaps(pages.limit(0)).isEmpty()


def test_planted_typos_are_found(spark):
    pick, day = random.Random(6), dt.datetime(2022, 1, 1)
    rows = []
    for i in range(3000):
        low = round(math.exp(pick.gauss(11, 0.4)), 2)
        rows.append((i, "A", low * (1000 if i % 300 == 0 else 1), low * 1.3, "RUR", None, "2021-05-01", day))
    rows += [rows[0], (9001, "A", float("nan"), None, "RUR", None, "2021", day), (9002, "A", 5e9, None, None, None, "2021", day), (9003, "A", -5.0, 0.0, "RUR", None, "2021", day)]
    found = outliers.mistyped_bounds(spark.createDataFrame(rows, LATEST_SCHEMA)).collect()
    assert {(r["vacancy_id"], r["bound"]) for r in found} == {(i, "salary_from") for i in range(0, 3000, 300)} and len(found) == 10
    assert all(100 < r["ratio"] < 10_000 for r in found)


@pytest.mark.parametrize("direct_traits", [2000, 2])
def test_effects_solve_the_penalised_least_squares(spark, monkeypatch, direct_traits):
    monkeypatch.setattr(effects, "DIRECT_TRAITS", direct_traits)
    pick = random.Random(9)
    rows = [([t for t in "abcde" if pick.random() < 0.5] + ["a", None], pick.lognormvariate(10, 0.5)) for _ in range(300)]
    model = effects.fit_pay(spark.createDataFrame(rows, "traits array<string>, pay double"))
    x = np.array([[t in traits for t in "abcde"] + [True] for traits, _ in rows], dtype=float)
    y = np.log([pay for _, pay in rows])
    exact = np.linalg.solve(x.T @ x + np.diag([1, 1, 1, 1, 1, 0]), x.T @ y)
    found = dict(model.factors())
    assert np.allclose([math.log(found[t]) for t in "abcde"] + [model.weights.intercept], exact, atol=1e-6)
    unseen = model.expected_pay(spark.createDataFrame([([],), (["new"],)], "traits array<string>")).collect()
    assert all(math.isclose(r["expected"], math.exp(exact[-1]), rel_tol=1e-5) for r in unseen)


def test_estimates_learn_nothing_from_held_out_vacancies(spark, small_dir):
    found = market.unstated_salary_estimates(spark, small_dir).collect()
    assert found and all(r["estimate"] > 0 and (r["salary"] is None or r["vacancy_id"] % 10 == 0) for r in found)
    assert len({r["vacancy_id"] for r in found}) == len(found)
    with pytest.raises(ValueError):
        effects.fit_pay(spark.createDataFrame([], "traits array<string>, pay double"))


def test_errors_beside_the_plain_guess(spark):
    judged = spark.createDataFrame([("a", 100, 200), ("b", 50, 50), (None, None, 1)], "name string, salary long, estimate long")
    learned = spark.createDataFrame([("a", 100), ("a", 400), ("a", 200), ("c", 50), (None, 50)], "name string, salary long")
    found = effects.estimate_errors(judged, learned).first()
    assert found["vacancies"] == 2 and math.isclose(found["error"], math.log(2) / 2) and math.isclose(found["plain_error"], (math.log(2) + math.log(2)) / 2)


def test_skill_effects_of_documents(spark, small_dir):
    found = market.skill_pay_effects(spark, small_dir).collect()
    assert found and all(r["n"] > 0 and 0 < r["pay_factor"] < 10 for r in found) and len({r["skill"] for r in found}) == len(found)


def test_quartiles_equal_those_of_sorted_salaries(spark):
    pick = random.Random(5)
    odd = [-5.0, 0.0, 1e-4, 1e-3, 2e15, math.inf, math.nan]
    rows = [
        (pick.choice([2020, 2021]), pick.choice(["A", "B", None]), pick.choice([*odd, 1000.0, pick.lognormvariate(10, 2)]), pick.random() < 0.2)
        for _ in range(600)
    ]
    rows += [(2022, "C", 7.0, False), (None, "A", 1.0, True), (2020, "A", None, True)]
    groups = defaultdict(list)
    for year, city, salary, match in rows:
        if year and salary is not None:
            for group in [("year", year, None), ("total", None, None)] + ([("city", None, city)] if city else []):
                groups[group].append((math.isnan(salary), salary, match))

    def quartile(values, k):
        return repr(values[math.ceil(len(values) * k / 4) - 1][1]) if values else "None"

    expected = {}
    for group, values in groups.items():
        values.sort(key=lambda v: (v[0], 0 if v[0] else v[1]))
        matched = [v for v in values if v[2]]
        expected[group] = (len(values), *(quartile(values, k) for k in (1, 2, 3)), len(matched), quartile(matched, 2))
    df = spark.createDataFrame(rows, "year int, area_name string, salary double, wanted boolean")
    got = spread.pay_spread(df, F.col("wanted")).collect()
    assert {tuple(r[:3]): (r.n, repr(r.q1), repr(r.median), repr(r.q3), r.prof_n, repr(r.prof_median)) for r in got} == expected
    assert len(got) == len(expected)
