"""Each job against its DuckDB statement over the same landed tables."""

import pytest

from salarium.operators.rates import ConflictingRatesError
from salarium.plans import current, database, frame, harvest, postings, rate_docs, strict, strict_series
from tests.oracle import assert_same, connect

POSTINGS_ONLY = [
    (postings.count_by_city, postings.COUNT_BY_CITY_SQL),
    (postings.count_by_year, postings.COUNT_BY_YEAR_SQL),
    (postings.sort_by_year, postings.SORT_BY_YEAR_SQL),
    (postings.local_year, postings.LOCAL_YEAR_SQL),
    (postings.month_key, postings.MONTH_KEY_SQL),
    (postings.year_of_month, postings.YEAR_OF_MONTH_SQL),
    (postings.match_contains, postings.MATCH_CONTAINS_SQL),
    (postings.match_regex, postings.MATCH_REGEX_SQL),
    (postings.match_suffix, postings.MATCH_SUFFIX_SQL),
    (postings.currency_label, postings.CURRENCY_LABEL_SQL),
    (postings.fixed_rate, postings.FIXED_RATE_SQL),
    (postings.salary_midpoint, postings.SALARY_MIDPOINT_SQL),
    (postings.currency_counts, postings.CURRENCY_COUNTS_SQL),
    (postings.frequent_currencies, postings.FREQUENT_CURRENCIES_SQL),
    (postings.date_range, postings.DATE_RANGE_SQL),
    (postings.city_share_frame, postings.CITY_SHARE_FRAME_SQL),
    (postings.city_threshold_frame, postings.CITY_THRESHOLD_FRAME_SQL),
    (postings.top_share_cities_frame, postings.TOP_SHARE_CITIES_FRAME_SQL),
    (postings.share_with_other, postings.SHARE_WITH_OTHER_SQL),
    (postings.percent_comma, postings.PERCENT_COMMA_SQL),
    (postings.major_city_rows, postings.MAJOR_CITY_ROWS_SQL),
    (current.postings_latest_upsert, current.POSTINGS_LATEST_UPSERT_SQL),
    (current.posting_history, current.POSTING_HISTORY_SQL),
]

CELLS = [
    (strict.complete_rows, strict.COMPLETE_ROWS_SQL),
    (strict.input_check, strict.INPUT_CHECK_SQL),
    (strict.strip_tags, strict.STRIP_TAGS_SQL),
    (strict.clean_lines, strict.CLEAN_LINES_SQL),
    (strict.clean_columns, strict.CLEAN_COLUMNS_SQL),
    (strict.salary_strict, strict.SALARY_STRICT_SQL),
    (strict.strict_report_years, strict.STRICT_REPORT_YEARS_SQL),
    (strict.salary_by_year_strict, strict.SALARY_BY_YEAR_STRICT_SQL),
    (strict.fill_empty_profession, strict.FILL_EMPTY_PROFESSION_SQL),
    (strict.profession_by_year_strict, strict.PROFESSION_BY_YEAR_STRICT_SQL),
    (strict.profession_total, strict.PROFESSION_TOTAL_SQL),
    (strict.city_share_strict, strict.CITY_SHARE_STRICT_SQL),
    (strict.city_threshold_strict, strict.CITY_THRESHOLD_STRICT_SQL),
    (strict.top_salary_cities_strict, strict.TOP_SALARY_CITIES_STRICT_SQL),
    (strict.top_share_cities_strict, strict.TOP_SHARE_CITIES_STRICT_SQL),
    (strict.strict_report_cities, strict.STRICT_REPORT_CITIES_SQL),
    (strict_series.strict_request_reports, strict_series.STRICT_REQUEST_REPORTS_SQL),
    (strict_series.strict_statistics_bundle, strict_series.STRICT_STATISTICS_BUNDLE_SQL),
    (strict_series.skill_demand_report, strict_series.SKILL_DEMAND_REPORT_SQL),
]

DOCS_AND_PAGES = [
    (rate_docs.rates_from_xml, rate_docs.RATES_FROM_XML_SQL),
    (rate_docs.currency_filter, rate_docs.CURRENCY_FILTER_SQL),
    (rate_docs.parse_decimal_comma, rate_docs.PARSE_DECIMAL_COMMA_SQL),
    (rate_docs.to_roubles, rate_docs.TO_ROUBLES_SQL),
    (rate_docs.rates_wide, rate_docs.RATES_WIDE_SQL),
    (rate_docs.rates_long, rate_docs.RATES_LONG_SQL),
    (rate_docs.rates_xml_to_store, rate_docs.RATES_XML_TO_STORE_SQL),
    (harvest.vacancies_from_json, harvest.VACANCIES_FROM_JSON_SQL),
    (harvest.harvest_pages, harvest.HARVEST_PAGES_SQL),
    (harvest.harvest_recent_postings, harvest.HARVEST_RECENT_POSTINGS_SQL),
    (harvest.harvest_to_postings, harvest.HARVEST_TO_POSTINGS_SQL),
    (harvest.missing_harvest_pages, harvest.MISSING_HARVEST_PAGES_SQL),
    (harvest.harvest_run_quality, harvest.HARVEST_RUN_QUALITY_SQL),
    (rate_docs.rate_doc_quality, rate_docs.RATE_DOC_QUALITY_SQL),
    (database.load_rates_store, database.LOAD_RATES_STORE_SQL),
]

WITH_STORED_RATES = [
    (rate_docs.build_rate_table, rate_docs.BUILD_RATE_TABLE_SQL),
    (harvest.harvest_to_salaries, harvest.HARVEST_TO_SALARIES_SQL),
    (frame.normalise_postings, frame.NORMALISE_POSTINGS_SQL),
    (frame.monthly_rate_join, frame.MONTHLY_RATE_JOIN_SQL),
    (frame.salary_frame, frame.SALARY_FRAME_SQL),
    (frame.rate_gaps, frame.RATE_GAPS_SQL),
    (frame.salary_by_year_frame, frame.SALARY_BY_YEAR_FRAME_SQL),
    (frame.profession_by_year_frame, frame.PROFESSION_BY_YEAR_FRAME_SQL),
    (frame.frame_year_report, frame.FRAME_YEAR_REPORT_SQL),
    (frame.region_year_report, frame.REGION_YEAR_REPORT_SQL),
    (frame.salary_by_city, frame.SALARY_BY_CITY_SQL),
    (frame.top_salary_cities_frame, frame.TOP_SALARY_CITIES_FRAME_SQL),
    (frame.frame_city_report, frame.FRAME_CITY_REPORT_SQL),
    (frame.profession_city_report, frame.PROFESSION_CITY_REPORT_SQL),
    (frame.statistics_bundle, frame.STATISTICS_BUNDLE_SQL),
    (frame.csv_sink, frame.CSV_SINK_SQL),
    (frame.pay_spread_report, frame.PAY_SPREAD_REPORT_SQL),
    (database.salary_sql, database.SALARY_SQL_SQL),
    (database.load_vacancies_store, database.LOAD_VACANCIES_STORE_SQL),
    (database.table_query, database.TABLE_QUERY_SQL),
    (database.sql_year_report, database.SQL_YEAR_REPORT_SQL),
    (database.year_stats_sql, database.YEAR_STATS_SQL_SQL),
    (database.sql_profession_report, database.SQL_PROFESSION_REPORT_SQL),
    (database.profession_by_year_sql, database.PROFESSION_BY_YEAR_SQL_SQL),
    (database.fill_years, database.FILL_YEARS_SQL),
    (database.city_share_sql, database.CITY_SHARE_SQL_SQL),
    (database.percent_text, database.PERCENT_TEXT_SQL),
    (database.sql_city_report, database.SQL_CITY_REPORT_SQL),
    (database.top_share_cities_sql, database.TOP_SHARE_CITIES_SQL_SQL),
]

RATE_FREE = POSTINGS_ONLY + CELLS + DOCS_AND_PAGES


def _id(case):
    return case[0].__name__


@pytest.fixture(scope="module")
def small_con(small_dir):
    return connect(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return connect(odd_dir)


@pytest.mark.parametrize("case", RATE_FREE + WITH_STORED_RATES, ids=_id)
def test_small_tables(spark, small_dir, small_con, case):
    job, sql = case
    assert_same(job(spark, small_dir), small_con, sql)


@pytest.mark.parametrize("case", RATE_FREE, ids=_id)
def test_odd_tables(spark, odd_dir, odd_con, case):
    job, sql = case
    assert_same(job(spark, odd_dir), odd_con, sql)


@pytest.mark.parametrize("case", WITH_STORED_RATES[1:6], ids=_id)
def test_odd_conflicting_rates_fail(spark, odd_dir, case):
    # The odd tables hold two different USD rates for one month.
    with pytest.raises(ConflictingRatesError):
        case[0](spark, odd_dir).collect()


def test_rate_table_with_a_lower_threshold(spark, small_con, small_dir):
    # At this scale no currency passes the default threshold; 20 postings do.
    sql = rate_docs.BUILD_RATE_TABLE_SQL.replace("count(*) > 5000", "count(*) > 20")
    out = rate_docs.build_rate_table(spark, small_dir, threshold=20)
    assert out.count() > 0
    assert_same(out, small_con, sql)
