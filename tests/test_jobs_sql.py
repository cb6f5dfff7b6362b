"""Each job against the SQL that states its result, on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys in every column.
"""

from __future__ import annotations

import pytest

from curbside.plans import (
    cleaning,
    profiling,
    quality,
    rankings,
    revenue,
    time_patterns,
)
from tests.sql_compare import assert_matches, duck


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize(
    "job, sql",
    [
        (revenue.precinct_revenue, revenue.PRECINCT_REVENUE_SQL),
        (rankings.top_streets, rankings.TOP_STREETS_SQL),
        (cleaning.clean_and_report, cleaning.CLEAN_AND_REPORT_SQL),
    ],
    ids=["precinct_revenue", "top_streets", "clean_and_report"],
)
def test_job_matches_sql_on_smallest_sample(spark, small_dir, job, sql):
    assert_matches(job(spark, small_dir), duck(small_dir), sql)


def test_latest_version_keys(spark, odd_dir, odd_duck):
    got = quality.latest_ticket_version(spark, odd_dir).select("summons_number", "latest_extract", "rows_in_latest")
    assert_matches(got, odd_duck, quality.LATEST_TICKET_VERSION_KEYS_SQL)


def test_latest_version_rerun_gives_same_rows(spark, odd_dir):
    first = sorted(tuple(r) for r in quality.latest_ticket_version(spark, odd_dir).collect())
    again = sorted(tuple(r) for r in quality.latest_ticket_version(spark, odd_dir).collect())
    assert first == again


def test_exploration_reports(spark, odd_dir, odd_duck):
    from curbside.plans.exploration import explore
    from curbside.plans.inputs import merged_tickets

    result = explore(merged_tickets(spark, odd_dir))
    assert_matches(result.top_violation_precincts, odd_duck, rankings.TOP_VIOLATION_PRECINCTS_SQL)
    assert_matches(result.top_issuer_precincts, odd_duck, rankings.TOP_ISSUER_PRECINCTS_SQL)
    assert_matches(result.top_body_types, odd_duck, rankings.TOP_BODY_TYPES_SQL)
    assert_matches(result.hourly_counts, odd_duck, time_patterns.HOURLY_COUNTS_SQL)
    assert_matches(result.null_counts, odd_duck, profiling.NULL_COUNTS_SQL)


def test_clean_reports(spark, odd_dir, odd_duck):
    report = cleaning.clean_and_report_all(spark, odd_dir)
    assert report.dropped_columns == ["time_first_observed", "unregistered_vehicle"]
    assert_matches(report.top_streets, odd_duck, rankings.TOP_STREETS_SQL)
    assert_matches(report.top_violations, odd_duck, rankings.TOP_VIOLATIONS_SQL)
    assert_matches(report.top_agencies, odd_duck, rankings.TOP_AGENCIES_SQL)
    assert_matches(report.luxury_share, odd_duck, rankings.LUXURY_SHARE_SQL)
