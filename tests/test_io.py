"""CSV hand-over files: round trips, single files, and saved models."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from curbside.sources.csv import read_csv, write_csv, write_single_csv


def test_round_trip_trims_text_and_turns_empty_into_null(spark, tmp_path):
    # Values made up for the test, with padding and blanks on purpose.
    df = spark.createDataFrame(
        [(1, ""), (2, " p "), (3, 'a, "b"'), (4, None), (5, "x  y"), (6, "Pequeña "), (7, "\t")],
        "i int, s string",
    )
    path = write_csv(df, str(tmp_path / "t"))
    back = {r.i: r.s for r in read_csv(spark, path, df.schema).collect()}
    assert back == {1: None, 2: "p", 3: 'a, "b"', 4: None, 5: "x  y", 6: "Pequeña", 7: None}


def test_single_csv_replaces_only_when_asked(spark, tmp_path):
    path = str(tmp_path / "one")
    write_single_csv(spark.range(5), path)
    with pytest.raises(AnalysisException):
        write_single_csv(spark.range(3), path)
    assert read_csv(spark, path, "id bigint").count() == 5
    write_single_csv(spark.range(3), path, "overwrite")
    assert read_csv(spark, path, "id bigint").count() == 3
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1
