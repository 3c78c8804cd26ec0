"""Physical plans: filters and columns reach the scan, matching stays in the JVM."""

import contextlib
import io

import pytest

from feedlens.plans import classify, reports, subscribe


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", [reports.tag_daily_recent, reports.tag_weekly_totals, classify.classify_regex,
                                 reports.top_hashtags, subscribe.vote_buckets])
def test_filters_reach_the_posts_scan(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    scans = [line for line in plan.splitlines() if "posts.parquet" in line]
    assert scans and any("PushedFilters: [" in s and "PushedFilters: []" not in s for s in scans)


@pytest.mark.parametrize("job", [classify.classify_regex, classify.party_mentions_daily, subscribe.track_filter,
                                 subscribe.subscription_filter, reports.tag_state_share,
                                 reports.top_members_timeline, subscribe.vote_extract])
def test_no_python_evaluation(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_only_the_normaliser_runs_in_python(spark, sf0001):
    plan = plan_text(classify.classify_normalized(spark, sf0001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(reports.tag_daily(spark, sf0001))
    scan = [line for line in plan.splitlines() if "posts.parquet" in line][0]
    assert "ReadSchema: struct<id:bigint,created_at:timestamp>" in scan
