"""Forecasts and level shifts: what they may look at, and what they must find."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.operators.series import filled_series, level_shifts, split_positions
from curbside.plans import forecasts
from tests.sql_compare import assert_matches, duck


def plain_splits(values):
    """The definition, taken literally and in floating point."""
    n = len(values)
    if n < 2:
        return []
    total, before, best, place = sum(values), 0, -1.0, 0
    for k in range(1, n):
        before += values[k - 1]
        if abs(before - k / n * total) > best + 1e-9:
            best, place = abs(before - k / n * total), k
    if best <= 1.36 * math.sqrt(n) * np.std(values):
        return []
    return [*plain_splits(values[:place]), place, *(place + p for p in plain_splits(values[place:]))]


def with_offsets(values):
    return split_positions(np.array(values, dtype=np.int64))


def test_splits_follow_the_definition():
    draw = random.Random(4)
    for _ in range(150):
        level, values = 3, []
        for _ in range(draw.randint(1, 120)):
            level = draw.randint(0, 9) if draw.random() < 0.03 else level
            values.append(level + draw.randint(0, 2))
        assert with_offsets(values) == plain_splits(values)


def test_a_jump_is_found_on_its_day_and_a_flat_series_has_none(spark):
    first, jump = dt.date(2016, 1, 1), dt.date(2016, 3, 1)
    days = [first + dt.timedelta(d) for d in range(120)]
    rows = [("jump", d, 9 if d >= jump else 4) for d in days] + [("flat", d, 5) for d in days] + [("once", days[3], 1)]
    table = spark.createDataFrame(rows, "k string, day date, n long")
    series = filled_series(table, "k", "day", "n", first, days[-1])
    assert {r.k: sum(r.n) for r in series.collect()} == {"jump": 60 * 4 + 60 * 9, "flat": 600, "once": 1}
    assert [tuple(r) for r in level_shifts(series, "k", "day", "n").collect()] == [("jump", jump, 4.0, 9.0)]
    assert level_shifts(series.limit(0), "k", "day", "n").count() == 0


@pytest.fixture(scope="module")
def monthly(spark):
    """Made-up revenue of four precincts over three years."""
    draw = random.Random(3)
    months = [dt.date(2014 + (6 + m) // 12, (6 + m) % 12 + 1, 1) for m in range(36)]
    rows = [(p, m, 50 * (10 * p + draw.randint(0, 9) + i // 3)) for p in range(1, 5) for i, m in enumerate(months)]
    return spark.createDataFrame(rows, "violation_precinct long, month date, actual_revenue long")


def forecast(monthly):
    _, rows = forecasts.monthly_forecasts(monthly, dt.date(2015, 7, 1), dt.date(2016, 7, 1))
    return {(r.violation_precinct, r.month): r.prediction for r in rows.collect()}


def test_no_forecast_looks_at_its_own_or_a_later_month(monthly):
    changed = dt.date(2016, 11, 1)
    before = forecast(monthly)
    revenue = F.when((F.col("month") == changed) & (F.col("violation_precinct") == 2), 900_000).otherwise(F.col("actual_revenue"))
    after = forecast(monthly.withColumn("actual_revenue", revenue))
    assert len(before) == 48 and before == forecast(monthly.repartition(3))
    assert {k: v for k, v in before.items() if k[1] <= changed} == {k: v for k, v in after.items() if k[1] <= changed}
    assert before[2, dt.date(2016, 12, 1)] != after[2, dt.date(2016, 12, 1)]


def test_precincts_without_history_get_no_forecast(spark, monthly):
    late = monthly.where("month >= '2016-07-01'").withColumn("violation_precinct", F.lit(9).cast("long"))
    early = monthly.where("month < '2016-07-01'").select(F.lit(9).cast("long").alias("violation_precinct"), "month", F.lit(0).cast("long").alias("actual_revenue")).distinct()
    assert {k[0] for k in forecast(monthly.unionByName(early).unionByName(late.dropDuplicates(["month"])))} == {1, 2, 3, 4}
    assert forecast(monthly.limit(0)) == {}


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_monthly_forecasts_beat_last_years_mean(spark, data_root, size):
    result = forecasts.forecast_monthly_revenue(spark, f"{data_root}/{size}")
    assert_matches(result.drop("predicted_revenue"), duck(f"{data_root}/{size}"), forecasts.ACTUAL_AND_BASELINE_SQL)
    errors = [F.avg((F.col(f"{kind}_revenue") - F.col("actual_revenue")) ** 2) for kind in ("predicted", "baseline")]
    predicted, baseline = result.agg(*errors).first()
    assert predicted <= baseline
