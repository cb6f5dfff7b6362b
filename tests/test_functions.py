"""Column functions on small, hand-made values."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from curbside.functions import clock_hour, clock_token, fold_spacing_and_case, key_bucket, strict_us_date

# Clock texts made up for the test; several are malformed on purpose.
CLOCKS = [
    ("0730A", "0730A", 7),
    ("0245P", "0245P", 14),
    ("1205A", "1205A", 0),
    ("1205P", "1205P", 12),
    ("0015A", "0015A", 0),
    ("1300A", "1300A", 1),
    ("2575P", "2575P", 13),
    ("0830", "", None),
    ("0730a", "", None),
    ("0730AM", "", None),
    ("00:00", "", None),
    ("0730A\n", "", None),
    ("٠٧٣٠A", "", None),
    (None, None, None),
]


def test_clock_token_and_hour(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CLOCKS], "t string")
    got = df.select("t", clock_token("t").alias("v"), clock_hour("t").alias("h")).collect()
    assert [(r.v, r.h) for r in got] == [(v, h) for _, v, h in CLOCKS]


# Date texts made up for the test; most are malformed on purpose.
DATES = [
    ("03/09/2020", dt.date(2020, 3, 9)),
    ("12/31/2069", dt.date(2069, 12, 31)),
    ("3/9/2020", None),
    ("02/30/2020", None),
    ("20200131", None),
    ("2016-03-09", None),
    ("03/09/2020 12:00:00 PM", None),
    ("00/10/2020", None),
    ("03/09/0000", None),
    ("", None),
    (None, None),
]


def test_strict_us_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r.d for r in df.select(strict_us_date("t").alias("d")).collect()]
    assert got == [d for _, d in DATES]


def test_strict_us_date_accepts_numbers_as_text(spark):
    df = spark.createDataFrame([(20170131,)], "t bigint")
    assert df.select(strict_us_date("t").alias("d")).first().d is None


def test_key_bucket_matches_duckdb_formula(spark):
    keys = [None, 0, 1, 42, 4000000018, 9999999999, -5]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = [r.b for r in df.select(key_bucket("k", "sample", 42).alias("b")).collect()]
    con = duckdb.connect()
    want = []
    for k in keys:
        text = "NULL" if k is None else str(k)
        sql = f"SELECT CAST(('0x' || substr(md5('sample:42:{text}'), 1, 8)) AS BIGINT) % 10000"
        want.append(con.execute(sql).fetchone()[0])
    assert got == want
    assert all(0 <= b < 10000 for b in got)


def test_key_bucket_depends_on_purpose(spark):
    df = spark.range(200).select(key_bucket("id", "sample").alias("a"), key_bucket("id", "split").alias("b"))
    assert df.where(F.col("a") != F.col("b")).count() > 150


@pytest.mark.parametrize(
    "text, key",
    [
        ("Broadway", "BROADWAY"),
        ("  broadway  ", "BROADWAY"),
        ("Broadway\u00a0", "BROADWAY"),
        ("W  53RD\tST", "W 53RD ST"),
        ("Calle Pequeña Ave", "CALLE PEQUEÑA AVE"),
        ("B'WAY", "B'WAY"),
        ("   ", None),
        (None, None),
    ],
)
def test_fold_spacing_and_case(spark, text, key):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(fold_spacing_and_case("t").alias("k")).first().k == key
