"""What jobs leave behind: written tables, files and the laws they promise."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from curbside import tickets
from curbside.operators.schema import conform, shared_fields
from curbside.operators.versions import upsert_by_key, upsert_counts
from curbside.plans import inputs, quality
from curbside.session import job_output
from curbside.sources.csv import read_csv
from tests.sql_compare import rows_of


def test_upsert_applied_again_changes_nothing(spark, odd_dir):
    counts = quality.upsert_next_extract(spark, odd_dir).first()
    master = spark.read.parquet(job_output(spark, odd_dir, "upsert_next_extract", "master"))
    assert master.count() == counts.master_keys
    assert master.select("summons_number").distinct().count() == master.count()
    frames = inputs.extracts(spark, odd_dir, tickets.MERGED_EXTRACTS)
    updates = conform(frames["fy2017"], shared_fields(list(frames.values())))
    again = upsert_by_key(master, updates, tickets.TICKET_KEY)
    assert rows_of(again) == rows_of(master)
    assert upsert_counts(master, updates, tickets.TICKET_KEY).first().inserted_keys == 0


def test_current_versions_are_one_row_per_number(spark, odd_dir):
    quality.latest_ticket_version(spark, odd_dir)
    current = spark.read.parquet(job_output(spark, odd_dir, "latest_ticket_version", "current"))
    assert current.where(F.col("summons_number").isNull()).count() == 0
    assert current.select("summons_number").distinct().count() == current.count()
    merged_columns = set(inputs.all_extracts(spark, odd_dir).columns) - {tickets.SOURCE_COLUMN}
    assert merged_columns <= set(current.columns)


def test_exploration_writes_rows_and_reports(spark, small_dir):
    from curbside.plans import exploration

    enriched = exploration.explore_tickets(spark, small_dir)
    base = "explore_tickets"
    written = read_csv(spark, job_output(spark, small_dir, base, "enriched"), enriched.schema)
    assert written.count() == enriched.count()
    for report in ("null_counts", "top_violation_precincts", "top_issuer_precincts", "top_body_types", "hourly_counts"):
        assert spark.read.option("header", True).csv(job_output(spark, small_dir, base, report)).count() > 0
    shape = spark.read.parquet(job_output(spark, small_dir, base, "shape")).first()
    assert shape.row_count == enriched.count() and shape.column_count == len(enriched.columns) - 2


def test_revenue_and_classify_writes_revenue_and_a_loadable_model(spark, small_dir):
    from curbside.ml.classifier import CodeClassifier
    from curbside.plans import classifier

    predictions = classifier.revenue_and_classify(spark, small_dir)
    revenue = read_csv(
        spark,
        job_output(spark, small_dir, "revenue_and_classify", "precinct_revenue"),
        "violation_precinct string, violation_count bigint, estimated_revenue bigint",
    )
    merged_rows = inputs.merged_tickets(spark, small_dir).count()
    assert revenue.agg(F.sum("violation_count")).first()[0] == merged_rows
    model = CodeClassifier.load(spark, job_output(spark, small_dir, "revenue_and_classify", "model"))
    assert model.stages.stages[-1].getOutputCol() == "predicted_code"
    assert model.body_types.count() > 0 and model.majority_code() in model.code_counts
    assert predictions.count() > 0


def _without_rows(spark, source, target):
    for name in tickets.ALL_EXTRACTS:
        spark.read.parquet(f"{source}/summons_{name}.parquet").limit(0).write.parquet(f"{target}/summons_{name}.parquet")
    return str(target)


def test_reports_on_extracts_without_rows_hold_zeros(spark, small_dir, tmp_path):
    from curbside.plans import time_patterns

    empty = _without_rows(spark, small_dir, tmp_path)
    failures = quality.validate_and_quarantine(spark, empty).collect()
    assert len(failures) == len(tickets.ALL_EXTRACTS) * len(quality.ticket_rules())
    assert {r.failed_rows for r in failures} == {0}
    late = time_patterns.late_tickets_report(spark, empty).collect()
    assert sorted(tuple(r) for r in late) == [(name, 0, 0, 0, 0) for name in tickets.ALL_EXTRACTS]
