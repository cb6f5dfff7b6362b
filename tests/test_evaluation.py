"""How far estimates and models can be trusted: redrawn samples and held-out folds."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from curbside.operators.sampling import redrawn_range
from curbside.plans import revenue
from tests.sql_compare import assert_matches, duck


def test_ranges_match_redraws_of_single_keys(spark):
    draw = random.Random(6)
    rows = [(draw.choice(["a", "a", "a", "b"]), draw.randint(1, 150)) for _ in range(400)] + [("one", 900), ("a", None)]
    sample = spark.createDataFrame(rows, "place string, number long")
    got = {r.place: r for r in redrawn_range(sample, "number", "place").collect()}
    again = {r.place: r for r in redrawn_range(sample.repartition(7), "number", "place").collect()}
    assert got == again
    generator = np.random.default_rng(1)
    for place in ("a", "b"):
        sizes = np.array([sum(r == (place, n) for r in rows) for n in {r[1] for r in rows}])
        low, high = np.percentile(generator.poisson(1, (20_000, len(sizes))) @ sizes, [2.5, 97.5])
        spread = math.sqrt((sizes**2).sum())
        assert got[place].rows == sizes.sum()
        assert abs(got[place].low - low) < 0.25 * spread and abs(got[place].high - high) < 0.25 * spread
    assert got["one"].low == 0 and got["one"].high >= 1
    assert redrawn_range(sample.limit(0), "number", "place").count() == 0


def test_ranges_cover_the_truth_about_as_often_as_stated(spark):
    # 400 made-up places of 6,000 tickets each, of which about one in a hundred is sampled.
    tickets = spark.range(400 * 6000).select("id", (F.col("id") % 400).alias("place"))
    sample = tickets.where(F.pmod(F.xxhash64("id"), F.lit(100)) == 0)
    ranges = redrawn_range(sample, "id", "place").collect()
    covered = sum(r.low * 100 <= 6000 <= r.high * 100 for r in ranges) / 400
    assert 0.9 <= covered <= 0.99


def test_revenue_intervals_stand_around_the_estimate(spark, odd_dir):
    ranges = revenue.revenue_intervals(spark, odd_dir)
    estimate = F.col("estimated_revenue")
    assert ranges.where((F.col("revenue_low") > estimate) | (F.col("revenue_high") < estimate)).isEmpty()
    assert_matches(
        ranges.drop("revenue_low", "revenue_high").withColumn("estimated_tickets", F.col("sampled_tickets") * 100),
        duck(odd_dir), revenue.SAMPLE_REVENUE_ESTIMATE_SQL,
    )
