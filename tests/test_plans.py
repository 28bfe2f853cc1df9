"""Physical plan shape: pruned scans, broadcast rate joins, no Python."""

from salarium.plans import frame, postings, strict


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rate_join_is_broadcast_and_native(spark, small_dir):
    text = plan_text(frame.frame_year_report(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(postings.count_by_city(spark, small_dir))
    assert "ReadSchema: struct<area_name:string>" in text


def test_strict_report_has_no_python(spark, small_dir):
    text = plan_text(strict.strict_report_cities(spark, small_dir))
    assert "EvalPython" not in text


def test_ranking_is_top_k(spark, small_dir):
    df = postings.top_share_cities_frame(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in text


def test_region_filter_runs_before_the_rate_join(spark, small_dir):
    text = plan_text(frame.region_year_report(spark, small_dir, region="Москва"))
    # The plan prints parents first: a filter below the join comes after it.
    assert "москва" in text
    assert text.index("москва") > text.index("BroadcastHashJoin")
    assert "EvalPython" not in text
