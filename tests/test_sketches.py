"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from curbside.operators.sketches import approx_quantiles, heavy_hitters
from curbside.plans import sketches
from tests.sql_compare import duck

MERGED = """
SELECT {cols} FROM summons_fy2016 UNION ALL SELECT {cols} FROM summons_fy2017
"""


def test_distinct_plates_within_five_percent(spark, odd_dir):
    got = {r.violation_precinct: r for r in sketches.approx_distinct_plates_by_precinct(spark, odd_dir).collect()}
    exact = duck(odd_dir).execute(
        f"SELECT violation_precinct, count(*), count(DISTINCT plate_id) FROM ({MERGED.format(cols='violation_precinct, plate_id')}) GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for precinct, tickets, plates in exact:
        row = got[precinct]
        assert row.tickets == tickets
        assert abs(row.estimated_distinct_plates - plates) <= 0.05 * plates
        if plates:
            assert row.estimated_distinct_plates >= 1


def test_plate_quantiles_within_rank_error(spark, odd_dir):
    rows = sketches.approx_plate_ticket_quantiles(spark, odd_dir).orderBy("quantile").collect()
    counts = sorted(
        c
        for (c,) in duck(odd_dir)
        .execute(
            "SELECT count(*) FROM (SELECT plate_id FROM summons_fy2015 UNION ALL SELECT plate_id FROM summons_fy2016 "
            "UNION ALL SELECT plate_id FROM summons_fy2017) WHERE plate_id IS NOT NULL GROUP BY plate_id"
        )
        .fetchall()
    )
    plates = len(counts)
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99, 0.999]
    values = [r.tickets_per_plate for r in rows]
    assert values == sorted(values)
    for r in rows:
        low = bisect.bisect_left(counts, r.tickets_per_plate)
        high = bisect.bisect_right(counts, r.tickets_per_plate)
        target = r.quantile * plates
        assert low - 0.01 * plates <= target <= high + 0.01 * plates


def test_heavy_hitter_streets_bounds(spark, odd_dir):
    got = {r.street_name: r.estimated_tickets for r in sketches.approx_top_streets(spark, odd_dir).collect()}
    con = duck(odd_dir)
    exact = dict(
        con.execute(
            f"SELECT street_name, count(*) FROM ({MERGED.format(cols='street_name')}) "
            "WHERE street_name IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    n = con.execute(f"SELECT count(*) FROM ({MERGED.format(cols='street_name')})").fetchone()[0]
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert not {s for s, c in exact.items() if c < 0.005 * n} & set(got)
    assert all(abs(est - exact[s]) <= 0.001 * n for s, est in got.items())


def test_heavy_hitters_on_a_skewed_column(spark):
    # A third of the rows hold one value, a few values are just above and
    # below the support, and many rare values fill the rest.
    hot = spark.range(0, 30000).select(F.lit("hot").alias("v"))
    near = spark.range(0, 1100).select(F.lit("above").alias("v"))
    below = spark.range(0, 400).select(F.lit("below").alias("v"))
    rare = spark.range(0, 58500).select((F.col("id") % 20000).cast("string").alias("v"))
    df = hot.unionByName(near).unionByName(below).unionByName(rare).repartition(7)
    got = {r.v: r.estimated_count for r in heavy_hitters(df, "v", 0.01).collect()}
    assert set(got) == {"hot", "above"}
    assert abs(got["hot"] - 30000) <= 90 and abs(got["above"] - 1100) <= 90


def test_approx_quantiles_of_a_known_column(spark):
    df = spark.range(1, 10001).select(F.col("id").alias("x"))
    rows = approx_quantiles(df, "x", [0.5, 0.9], accuracy=10000).collect()
    assert [(r.quantile, r.x) for r in rows] == [(0.5, 5000), (0.9, 9000)]
