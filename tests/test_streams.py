"""Streaming jobs: files arriving one by one, stops, restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from pyspark.sql import functions as F

from curbside import tickets
from curbside.plans import quality, revenue, time_patterns
from curbside.plans.quality import ticket_rules
from curbside.plans.streams import (
    ALL_SCHEMA,
    PLATE_SPREES_SQL,
    stream_daily_counts_watermark,
    stream_dates_set_aside,
    stream_hourly_counts,
    stream_merge_extracts,
    stream_plate_sprees,
    stream_precinct_revenue,
    stream_validate_quarantine,
    ticket_moments,
)
from curbside.streaming.jobs import start_merge, start_running_counts, start_validation
from curbside.streaming.landing import file_reader
from curbside.streaming.sprees import sprees_so_far, start_sprees
from tests.sql_compare import assert_matches, duck, rows_of


def _arrive(src_dir: str, landing: str, name: str) -> None:
    shutil.copy(f"{src_dir}/summons_{name}.parquet", f"{landing}/summons_{name}.parquet")


def _merge(spark, landing, table, checkpoint):
    q = start_merge(
        spark, landing, tickets.ALL_EXTRACTS_GLOB, ALL_SCHEMA, tickets.SOURCE_COLUMN,
        tickets.EXTRACT_NAME_PATTERN, table, checkpoint,
    )
    q.awaitTermination()
    assert q.exception() is None


def test_validation_stream_routes_every_row_once(spark, odd_dir, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    checked, checkpoint = (str(tmp_path / n) for n in ("checked", "checkpoint"))
    for name in tickets.ALL_EXTRACTS:
        _arrive(odd_dir, landing, name)
        q = start_validation(
            spark, landing, tickets.ALL_EXTRACTS_GLOB, ALL_SCHEMA, tickets.SOURCE_COLUMN,
            tickets.EXTRACT_NAME_PATTERN, ticket_rules, checked, checkpoint,
        )
        q.awaitTermination()
    rows = spark.read.parquet(checked)
    clean_rows = rows.where(F.col("status") == "clean").count()
    quarantined = rows.where(F.col("status") == "quarantine")
    total = sum(spark.read.parquet(f"{odd_dir}/summons_{n}.parquet").count() for n in tickets.ALL_EXTRACTS)
    assert clean_rows + quarantined.count() == total
    assert quarantined.where(F.size("broken_rules") == 0).count() == 0
    assert rows.where((F.col("status") == "clean") & (F.size("broken_rules") > 0)).count() == 0
    assert {r.source_extract for r in rows.select("source_extract").distinct().collect()} == set(tickets.ALL_EXTRACTS)


def test_running_counts_survive_a_restart(spark, odd_dir, tmp_path):
    landing, result, checkpoint = (str(tmp_path / n) for n in ("landing", "result", "checkpoint"))
    os.makedirs(landing)

    def derive(rows):
        return rows.select(F.coalesce(F.col("violation_precinct").cast("string"), F.lit("unknown")).alias("violation_precinct"))

    def finish(counts):
        return counts.select(
            "violation_precinct",
            F.col("__count").alias("violation_count"),
            (F.col("__count") * 50).cast("bigint").alias("estimated_revenue"),
        )

    for name in tickets.MERGED_EXTRACTS:
        _arrive(odd_dir, landing, name)
        for _ in range(2):
            q = start_running_counts(
                spark, landing, tickets.MERGED_EXTRACTS_GLOB, "violation_precinct int", derive,
                ["violation_precinct"], result, checkpoint, finish=finish,
            )
            q.awaitTermination()
    got = spark.read.parquet(result)
    assert_matches(got, duck(odd_dir), revenue.PRECINCT_REVENUE_SQL)


def test_daily_counts_close_days_and_count_each_row_once(spark, odd_dir):
    days = stream_daily_counts_watermark(spark, odd_dir)
    rows = rows_of(days)
    assert len({r[0] for r in rows}) == len(rows)
    again = rows_of(stream_daily_counts_watermark(spark, odd_dir))
    assert again == rows
    assert all(r[1] > 0 for r in rows)


def test_stream_jobs_match_batch_jobs(spark, small_dir):
    from curbside.plans import streams

    con = duck(small_dir)
    assert_matches(streams.stream_hourly_counts(spark, small_dir), con, time_patterns.HOURLY_COUNTS_SQL)
    assert_matches(streams.stream_precinct_revenue(spark, small_dir), con, revenue.PRECINCT_REVENUE_SQL)


def test_part_files_of_one_extract_are_read_together(spark, tmp_path):
    from pyspark.sql import types as T

    from curbside.streaming.landing import read_conformed

    first = spark.createDataFrame([(1, 10)], "summons_number bigint, violation_code int")
    second = spark.createDataFrame([(2, 20)], "summons_number bigint, violation_code int")
    older = spark.createDataFrame([("3", 30)], "summons_number string, violation_code bigint")
    paths = []
    for name, df in (("summons_fy2016_a", first), ("summons_fy2016_b", second), ("summons_fy2015_a", older)):
        path = str(tmp_path / f"{name}.parquet")
        df.coalesce(1).write.parquet(path)
        paths.append(path)
    fields = [T.StructField("summons_number", T.LongType()), T.StructField("violation_code", T.LongType())]
    rows = read_conformed(spark, paths, fields, "source_extract", tickets.EXTRACT_NAME_PATTERN)
    assert sorted(tuple(r) for r in rows.collect()) == [(1, 10, "fy2016"), (2, 20, "fy2016"), (3, 30, "fy2015")]
    assert len(rows.inputFiles()) == 3


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_daily_counts_match_a_plain_simulation_of_the_watermark(spark, odd_dir, tmp_path, zone):
    import datetime as dt

    from curbside.functions.dates import strict_us_date
    from curbside.plans.streams import LATENESS, plausible_event_time
    from curbside.streaming.jobs import start_daily_counts

    landing, result, checkpoint = (str(tmp_path / n) for n in ("landing", "days", "checkpoint"))
    os.makedirs(landing)
    # The oldest extract arrives between the other two, so much of it is late.
    order = ["fy2017", "fy2015", "fy2016"]
    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for name in order:
            _arrive(odd_dir, landing, name)
            q = start_daily_counts(
                spark, landing, tickets.ALL_EXTRACTS_GLOB, plausible_event_time, LATENESS, result, checkpoint
            )
            q.awaitTermination()
        got = {r.issue_date: r.tickets for r in spark.read.parquet(result).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)

    allowance = dt.timedelta(days=30)
    watermark, counts = None, {}
    for name in order:
        last_day = tickets.fiscal_year(name)[1]
        dates = [
            r.d
            for r in spark.read.parquet(f"{odd_dir}/summons_{name}.parquet")
            .select(strict_us_date("issue_date").alias("d"))
            .where(F.col("d").isNotNull() & (F.col("d") <= F.lit(last_day)))
            .collect()
        ]
        for d in dates:
            if watermark is None or d + dt.timedelta(days=1) > watermark:
                counts[d] = counts.get(d, 0) + 1
        newest = max(dates) - allowance
        watermark = newest if watermark is None else max(watermark, newest)
    closed = {d: c for d, c in counts.items() if d + dt.timedelta(days=1) <= watermark}
    assert got == closed
    assert sum(closed.values()) < sum(counts.values())


def test_daily_counts_of_a_backlog_keep_every_year(spark, odd_dir, tmp_path):
    import datetime as dt

    from curbside.functions.dates import strict_us_date

    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    for name in tickets.ALL_EXTRACTS:
        _arrive(odd_dir, landing, name)
    spark.createDataFrame([("09/01/2017",)] * 3 + [("12/01/2017",)], "issue_date string").coalesce(1).write.parquet(
        str(tmp_path / "new")
    )
    part = next(f for f in os.listdir(tmp_path / "new") if f.endswith(".parquet"))
    shutil.copy(tmp_path / "new" / part, f"{landing}/summons_fy2018.parquet")
    for name in os.listdir(landing):
        os.utime(os.path.join(landing, name), (1_600_000_000, 1_600_000_000))
    got = {r.issue_date: r.tickets for r in stream_daily_counts_watermark(spark, landing).collect()}

    want = {}
    for name in tickets.ALL_EXTRACTS:
        first, last = tickets.fiscal_year(name)
        rows = spark.read.parquet(f"{odd_dir}/summons_{name}.parquet").select(strict_us_date("issue_date").alias("d"))
        for r in rows.where(F.col("d") <= F.lit(last)).groupBy("d").count().collect():
            want[r.d] = want.get(r.d, 0) + r["count"]
    want[dt.date(2017, 9, 1)] = 3
    assert got == want


def test_tickets_dated_after_their_year_are_kept_apart(spark, odd_dir):
    from curbside.functions.dates import strict_us_date

    want = []
    for name in tickets.ALL_EXTRACTS:
        last = tickets.fiscal_year(name)[1]
        rows = spark.read.parquet(f"{odd_dir}/summons_{name}.parquet")
        late = rows.where(strict_us_date("issue_date") > F.lit(last))
        want += [(r.summons_number, r.issue_date, last) for r in late.collect()]
    for _ in range(2):  # a second run finds nothing new
        got = [tuple(r) for r in stream_dates_set_aside(spark, odd_dir).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert want


def test_failures_of_a_new_extract_are_counted(spark, odd_dir, tmp_path):
    landing = str(tmp_path)
    _arrive(odd_dir, landing, "fy2016")
    shutil.copy(f"{odd_dir}/summons_fy2017.parquet", f"{landing}/summons_fy2018.parquet")
    failed = {}
    for row in stream_validate_quarantine(spark, landing).collect():
        failed[row.source_extract] = failed.get(row.source_extract, 0) + row.failed_rows
    assert set(failed) == {"fy2015", "fy2016", "fy2017", "fy2018"}
    assert failed["fy2018"] > 0 and failed["fy2015"] == failed["fy2017"] == 0


def _sprees(spark, landing, folder):
    schema = "summons_number bigint, plate_id string, issue_date string, violation_time string"
    rows = file_reader(spark, tickets.ALL_EXTRACTS_GLOB, None).schema(schema).parquet(landing)
    query = start_sprees(ticket_moments(rows), "plate_id", "4 hours", "1 day", *(f"{folder}/{n}" for n in ("done", "open", "checkpoint")))
    query.awaitTermination()
    assert query.exception() is None
    found = sprees_so_far(spark, "plate_id string", f"{folder}/done", f"{folder}/open")
    return found.toDF("plate_id", "first_ticket", "last_ticket", "tickets")


def test_sprees_equal_those_of_whole_tables_after_stops_and_replays(spark, odd_dir, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "state")
    os.makedirs(landing)
    for name in tickets.ALL_EXTRACTS:
        _arrive(odd_dir, landing, name)
        _sprees(spark, landing, folder)
        # The batch wrote its sprees but was not marked done, as after a crash.
        last = max(int(f) for f in os.listdir(f"{folder}/checkpoint/commits") if f.isdigit())
        for leftover in (str(last), f".{last}.crc"):
            if os.path.exists(f"{folder}/checkpoint/commits/{leftover}"):
                os.remove(f"{folder}/checkpoint/commits/{leftover}")
        result = _sprees(spark, landing, folder)
    assert result.count() > 10
    assert_matches(result, duck(odd_dir), PLATE_SPREES_SQL)
    # Only what tickets of the last day can still lengthen stays in the running state.
    kept = spark.read.parquet(f"{folder}/open").where("batch_id = 2")
    oldest, newest = kept.agg(F.min("last_event"), F.max("last_event")).first()
    assert newest - oldest <= dt.timedelta(hours=28)


def test_sprees_of_a_backlog(spark, small_dir):
    assert_matches(stream_plate_sprees(spark, small_dir), duck(small_dir), PLATE_SPREES_SQL)


def test_a_spree_across_two_extracts_is_one(spark, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "state")
    os.makedirs(landing)
    # Tickets made up for this test: one burst over the turn of the fiscal year, and a pair too far apart.
    rows = {
        "fy2016": [(1, "A", "06/30/2016", "0930P"), (2, "A", "06/30/2016", "1130P"), (2, "A", "06/30/2016", "1130P"), (3, "B", "06/30/2016", "1000P")],
        "fy2017": [(4, "A", "07/01/2016", "0330A"), (5, "B", "07/01/2016", "0201A"), (6, "C", "06/30/2016", "0201A"), (7, None, "07/01/2016", "0201A")],
    }
    for name, found in rows.items():
        table = spark.createDataFrame(found, "summons_number long, plate_id string, issue_date string, violation_time string")
        table.toPandas().to_parquet(f"{landing}/summons_{name}.parquet")
        result = _sprees(spark, landing, folder)
    (spree,) = result.collect()
    assert (spree.plate_id, spree.tickets, str(spree.first_ticket), str(spree.last_ticket)) == ("A", 3, "2016-06-30 21:30:00", "2016-07-01 03:30:00")


@pytest.fixture(scope="module")
def parted_dir(spark, odd_dir, tmp_path_factory):
    """The odd extracts, each a folder of part files."""
    folder = str(tmp_path_factory.mktemp("parted"))
    for name in tickets.ALL_EXTRACTS:
        spark.read.parquet(f"{odd_dir}/summons_{name}.parquet").repartition(3).write.parquet(f"{folder}/summons_{name}.parquet")
    return folder


def test_hourly_counts_of_extracts_in_folders(spark, odd_dir, parted_dir):
    assert_matches(stream_hourly_counts(spark, parted_dir), duck(odd_dir), time_patterns.HOURLY_COUNTS_SQL)


def test_sprees_of_extracts_in_folders(spark, odd_dir, parted_dir):
    assert_matches(stream_plate_sprees(spark, parted_dir), duck(odd_dir), PLATE_SPREES_SQL)


def test_precinct_revenue_of_extracts_in_folders(spark, odd_dir, parted_dir):
    assert_matches(stream_precinct_revenue(spark, parted_dir), duck(odd_dir), revenue.PRECINCT_REVENUE_SQL)


def test_validation_and_daily_counts_of_extracts_in_folders(spark, odd_dir, parted_dir):
    assert_matches(stream_validate_quarantine(spark, parted_dir), duck(odd_dir), quality.VALIDATE_AND_QUARANTINE_SQL)
    for job in (stream_daily_counts_watermark, stream_dates_set_aside):
        assert rows_of(job(spark, parted_dir)) == rows_of(job(spark, odd_dir)) != []


def test_precinct_revenue_of_extracts_with_wider_precincts(spark, odd_dir, tmp_path):
    for name, kind in (("fy2016", "int"), ("fy2017", "bigint")):
        rows = spark.read.parquet(f"{odd_dir}/summons_{name}.parquet")
        rows.withColumn("violation_precinct", rows.violation_precinct.cast(kind)).write.parquet(f"{tmp_path}/summons_{name}.parquet")
    assert_matches(stream_precinct_revenue(spark, str(tmp_path)), duck(odd_dir), revenue.PRECINCT_REVENUE_SQL)
