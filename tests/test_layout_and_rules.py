"""The clustered ticket table, and rules that plates break together."""

from __future__ import annotations

import datetime as dt
import itertools

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from curbside.plans import inputs
from curbside.plans.layout import clustered_ticket_layout
from curbside.plans.offenders import VIOLATION_CODE_PAIRS_SQL, violation_code_rules
from curbside.session import job_output
from curbside.sources.clustered import file_ranges, write_clustered
from tests.sql_compare import assert_matches, duck


def test_filters_read_few_files_and_find_every_row(spark, odd_dir):
    costs = clustered_ticket_layout(spark, odd_dir).collect()
    written = spark.read.parquet(job_output(spark, odd_dir, "clustered_ticket_layout"))
    merged = inputs.all_extracts(spark, odd_dir)
    same = [c for c in merged.columns if c != "issue_date"]
    assert written.select(same).exceptAll(merged.select(same)).isEmpty() and written.count() == merged.count()
    month = F.date_format("issue_date", "yyyy-MM")
    for name, value in (("issue_month", month), ("violation_precinct", F.col("violation_precinct").cast("string"))):
        plain = {r[0]: r[1] for r in written.groupBy(value).count().collect() if r[0] is not None}
        mine = [r for r in costs if r.filter_column == name]
        assert {r.filter_value: r.tickets for r in mine} == plain
        assert all(1 <= r.blocks_read <= r.blocks and r.blocks >= 16 for r in mine)
        assert sum(r.blocks_read / r.blocks for r in mine) / len(mine) <= 0.4


def test_a_hot_value_fills_several_files_and_footers_hold_the_ranges(spark, tmp_path):
    day = F.date_add(F.lit(dt.date(2016, 1, 1)), (F.col("id") % 50).cast("int"))
    place = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 97).cast("long")
    rows = spark.range(30_000).select("id", day.alias("day"), place.alias("place"))
    path = write_clustered(rows, str(tmp_path / "t"), "day", "place", "id")
    ranges = file_ranges(spark, path, "day", "place").collect()
    assert spark.read.parquet(path).exceptAll(rows).isEmpty()
    assert sum(r.place_low == 0 for r in ranges) >= 6
    sizes = [pq.read_metadata(str(f)).num_rows for f in (tmp_path / "t").glob("*.parquet")]
    assert max(sizes) < 30_000 / 10
    for r in ranges:
        group = pq.read_metadata(r.file.removeprefix("file:").replace("//", "/")).row_group(0)
        stats = {group.column(i).path_in_schema: group.column(i).statistics for i in range(3)}
        assert (stats["place"].min, stats["place"].max) == (r.place_low, r.place_high)


def test_pairs_of_codes_equal_plain_counts(spark, odd_dir):
    rules = violation_code_rules(spark, odd_dir)
    assert_matches(rules.where(F.size("antecedent") == 1), duck(odd_dir), VIOLATION_CODE_PAIRS_SQL)


def test_rules_of_every_size_and_exact_bounds(spark, tmp_path):
    # 140 made-up plates: 7 of them, exactly 5%, share three codes; a placeholder has many tickets.
    plates = [(f"P{i}", c) for i in range(7) for c in (1, 2, 3)] + [(f"Q{i}", 50) for i in range(132)]
    rows = plates + [("BLANKPLATE", 50)] * 500 + [("P1", 0), ("P1", None), (None, 7), ("P0", 1)]
    table = spark.createDataFrame(rows, "plate_id string, violation_code int")
    for year in (2015, 2016, 2017):
        (table if year == 2016 else table.limit(0)).write.parquet(f"{tmp_path}/summons_fy{year}.parquet")
    got = {(tuple(r.antecedent), r.consequent): (r.plates, r.confidence, r.lift) for r in violation_code_rules(spark, str(tmp_path)).collect()}
    sets = [s for n in (1, 2) for s in itertools.combinations((1, 2, 3), n)]
    assert got == {(s, c): (7, 1.0, 20.0) for s in sets for c in {1, 2, 3} - set(s)}
