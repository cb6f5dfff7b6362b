"""Forecasts per plate, and descriptions restored on all tickets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside.plans import descriptions, inputs, plate_forecasts
from curbside.session import job_output
from tests.sql_compare import assert_matches, duck


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_plate_forecasts_beat_repeating_the_last_quarter(spark, data_root, size):
    result = plate_forecasts.forecast_plate_tickets(spark, f"{data_root}/{size}")
    assert_matches(result.drop("predicted_tickets"), duck(f"{data_root}/{size}"), plate_forecasts.PLATE_QUARTERS_SQL)
    errors = spark.read.option("header", True).csv(job_output(spark, f"{data_root}/{size}", "forecast_plate_tickets", "metrics")).first()
    assert float(errors.predicted_error) <= float(errors.baseline_error)
    assert result.where("predicted_tickets is null or predicted_tickets < 0").isEmpty()


def test_plate_forecasts_use_earlier_quarters_only(spark):
    # Made-up plates: steady ones, ones seen once, and one that only appears in the last quarter.
    rows = [(f"S{i}", [8] * 12) for i in range(5)] + [(f"O{i}", [int(q == i) for q in range(12)]) for i in range(9)] + [("N", [0] * 11 + [4])]

    def forecast(last):
        histories = spark.createDataFrame([(plate, counts[:-1] + [last or counts[-1]]) for plate, counts in rows], "plate_id string, counts array<long>")
        found = plate_forecasts.next_quarter(histories, plate_forecasts.usual_changes(histories, 11), 11)
        return {r.plate_id: r.predicted_tickets for r in found.collect()}

    assert forecast(None) == forecast(99)
    assert forecast(None) == {f"S{i}": 8.0 for i in range(5)} | {f"O{i}": 0.0 for i in range(9)}


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_descriptions_are_restored_on_all_tickets(spark, data_root, size):
    data_dir = f"{data_root}/{size}"
    result = descriptions.restore_violation_descriptions(spark, data_dir)
    assert_matches(result, duck(data_dir), descriptions.RESTORED_DESCRIPTIONS_SQL)
    written = spark.read.parquet(job_output(spark, data_dir, "restore_violation_descriptions", "tickets"))
    before = inputs.all_extracts(spark, data_dir)
    assert written.columns == before.columns and written.count() == before.count()
    usual = {r.violation_code: r.description for r in result.collect()}
    found = written.where("violation_code between 1 and 99").groupBy("violation_code").agg(F.collect_set("violation_description").alias("texts"))
    assert all(r.texts == [usual[r.violation_code]] for r in found.collect() if usual[r.violation_code] is not None)


def test_equally_common_descriptions_give_the_smaller(spark):
    rows = [(5, "b", 2), (5, "a", 2), (5, None, 9), (5, " \t", 9), (6, "", 1)]
    counts = spark.createDataFrame(rows, "violation_code long, violation_description string, tickets long")
    assert [tuple(r) for r in descriptions.usual_descriptions(counts).collect()] == [(5, "a")]
