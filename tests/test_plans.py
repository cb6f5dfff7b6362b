"""Physical plans: the properties the jobs rely on to scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from curbside.operators.ranking import counts_by_each
from curbside.plans import inputs, profiling, rankings
from curbside.session import checkpointed


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_null_counts_read_each_extract_once(spark, small_dir):
    plan = plan_of(profiling.null_counts(spark, small_dir))
    assert plan.count("Scan parquet") == 2


def test_global_top_k_keeps_k_rows_per_task(spark, small_dir):
    plan = plan_of(rankings.top_violation_precincts(spark, small_dir))
    assert "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan
    assert "partial_count" in plan


def test_top_k_per_group_limits_rows_before_the_shuffle(spark, small_dir):
    plan = plan_of(rankings.top_streets_per_precinct(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_counts_by_each_scans_once_and_reads_the_checkpoint_after(spark, small_dir):
    merged = inputs.merged_tickets(spark, small_dir)
    keys = ["violation_precinct", "issuer_precinct", "vehicle_body_type"]
    cols = [merged[k] for k in keys]
    together = merged.groupingSets([[c] for c in cols], *cols).count()
    plan = plan_of(together)
    assert plan.count("Expand") == 1 and plan.count("Scan parquet") == 2
    counted = counts_by_each(merged, keys)
    assert "Scan parquet" not in plan_of(counted["issuer_precinct"])


@pytest.mark.parametrize(
    "job",
    [
        rankings.top_streets, rankings.top_violations, rankings.top_agencies, rankings.top_streets_per_precinct,
        rankings.top_violations_per_agency, rankings.tickets_by_registration_state, rankings.luxury_share,
        rankings.luxury_share_by_precinct,
    ],
    ids=lambda job: job.__name__,
)
def test_cleaned_counts_scan_each_extract_once(spark, odd_dir, monkeypatch, job):
    counted = []
    monkeypatch.setattr(inputs, "checkpointed", lambda df: counted.append(plan_of(df)) or checkpointed(df))
    result = plan_of(job(spark, odd_dir))
    assert [p.count("Scan parquet") for p in counted] == [2]
    assert "Scan parquet" not in result
