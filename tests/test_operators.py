"""Generic operators on small rows built here, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.operators.cleaning import (
    complete_rows,
    drop_sparse_columns,
    fill_defaults,
    null_fractions_row,
    replace_values,
)
from curbside.operators.counting import (
    count_rows_by,
    count_values_by,
    estimate_revenue,
    segment_share,
    share_within,
)
from curbside.operators.profiling import null_counts, table_shape
from curbside.operators.ranking import ordered_index, top_k, top_k_per_group
from curbside.operators.sampling import keyed_sample, keyed_split
from curbside.operators.schema import common_type, union_aligned
from curbside.operators.validation import check_rules, rule_failures
from curbside.operators.versions import (
    duplicate_keys,
    latest_version,
    one_row_per_key,
    upsert_by_key,
    upsert_counts,
)


def test_replace_values_is_exact(spark):
    df = spark.createDataFrame(
        [("99", "999"), ("NY", "99"), (None, None), (" 99", "0999")], "registration_state string, plate_type string"
    )
    out = replace_values(df, {"registration_state": {"99": "unknown"}, "plate_type": {"999": "unknown"}, "gone": {}})
    assert [tuple(r) for r in out.collect()] == [
        ("unknown", "unknown"),
        ("NY", "99"),
        (None, None),
        (" 99", "0999"),
    ]


def test_fill_defaults_widens_and_ignores_absent(spark):
    df = spark.createDataFrame(
        [(None, None, None, ""), (7, "A", 3, "x")], "precinct int, plate string, code int, note string"
    )
    out = fill_defaults(df, {"precinct": "unknown", "plate": -1, "code": -1, "absent": 0})
    assert dict(out.dtypes) == {"precinct": "string", "plate": "string", "code": "int", "note": "string"}
    assert [tuple(r) for r in out.collect()] == [("unknown", "-1", -1, ""), ("7", "A", 3, "x")]


def test_fill_defaults_strict_raises_on_absent_column(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(KeyError):
        fill_defaults(df, {"b": 0}, strict=True)


def test_drop_sparse_columns_threshold_is_strict(spark):
    rows = [(i, "x" if i >= 17 else None, "x" if i >= 18 else None, None) for i in range(20)]
    df = spark.createDataFrame(rows, "i int, s85 string, s90 string, s100 string")
    kept, dropped = drop_sparse_columns(df, 0.85)
    assert dropped == ["s90", "s100"]
    assert kept.columns == ["i", "s85"]


def test_drop_sparse_columns_on_empty_input(spark):
    df = spark.createDataFrame([], "a string, b int")
    kept, dropped = drop_sparse_columns(df, 0.85)
    assert dropped == [] and kept.columns == ["a", "b"]
    assert tuple(null_fractions_row(df).first()) == (None, None)


def test_complete_rows_keeps_empty_strings(spark):
    df = spark.createDataFrame([("", 1, "z"), (None, 2, "z"), ("a", None, "z")], "a string, b int, c string")
    assert [tuple(r) for r in complete_rows(df, ["a", "b"]).collect()] == [("", 1)]


def test_profiles_in_one_scan(spark):
    df = spark.createDataFrame([(None, ""), ("99", None), ("99", None)], "a string, b string")
    assert {r.column_name: r.null_count for r in null_counts(df).collect()} == {"a": 1, "b": 2}
    shape = table_shape(df, "t").first()
    assert (shape.row_count, shape.column_count, shape.column_names) == (3, 2, ["a", "b"])


def test_common_type():
    assert common_type([T.IntegerType(), T.LongType()]) == T.LongType()
    assert common_type([T.LongType(), T.StringType()]) == T.StringType()
    assert common_type([T.IntegerType(), T.DoubleType()]) == T.DoubleType()
    assert common_type([T.StringType(), T.StringType()]) == T.StringType()


def test_union_aligned_keeps_repeats_and_widens(spark):
    a = spark.createDataFrame([(1, 10, "x", "only a")], "k int, v int, s string, a string")
    b = spark.createDataFrame([("y", 2, 20000000000, 5)], "s string, k bigint, v bigint, b int")
    c = spark.createDataFrame([(1, "10", "x")], "k int, v string, s string")
    merged = union_aligned({"a": a, "b": b, "c": c}, "src")
    assert merged.dtypes == [("k", "bigint"), ("v", "string"), ("s", "string"), ("src", "string")]
    assert sorted(tuple(r) for r in merged.collect()) == [
        (1, "10", "x", "a"),
        (1, "10", "x", "c"),
        (2, "20000000000", "y", "b"),
    ]


def test_union_aligned_needs_a_shared_column(spark):
    a = spark.createDataFrame([(1,)], "a int")
    b = spark.createDataFrame([(1,)], "b int")
    with pytest.raises(ValueError):
        union_aligned([a, b])


def test_segment_share_counts_values_not_rows(spark):
    df = spark.createDataFrame(
        [("BMW", "p1"), ("AUDI", "p2"), ("FORD", "p3"), ("Audi", None)], "make string, post string"
    )
    row = segment_share(df, "make", ["BMW", "Audi"], "post").first()
    assert (row.member_values, row.all_values) == (1, 3)
    assert row.share == pytest.approx(1 / 3)
    none = segment_share(df, "make", ["Porsche"], "post").first()
    assert none.share == 0.0
    empty = segment_share(df.limit(0), "make", ["BMW"], "post").first()
    assert (empty.all_values, empty.share) == (0, None)


def test_share_within_treats_null_as_a_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("A", 1)], "body string, code int")
    counts = count_rows_by(df, "body", "code", name="n")
    shares = share_within(counts, "n", ["body"], "share")
    assert sorted(((r.body, r.code, r.share) for r in shares.collect()), key=repr) == sorted(
        [(None, 1, 0.5), (None, 2, 0.5), ("A", 1, 1.0)], key=repr
    )
    total = share_within(counts, "n", (), "share")
    assert sum(r.share for r in total.collect()) == pytest.approx(1.0)


def test_estimate_revenue(spark):
    df = spark.createDataFrame([("0",), ("0",), ("unknown",)], "p string")
    got = {r.p: (r.violation_count, r.estimated_revenue) for r in estimate_revenue(df, "p", 50).collect()}
    assert got == {"0": (2, 100), "unknown": (1, 50)}


def test_top_k_breaks_ties_by_value_with_null_last(spark):
    vals = ["b", "a", None, "c", "c", "a", None, "b"]
    df = spark.createDataFrame([(v,) for v in vals], "k string")
    got = [tuple(r) for r in top_k(df, "k", 3, "n").orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]
    everything = [tuple(r) for r in top_k(df, "k", 10, "n").orderBy("rank").collect()]
    assert everything[-1] == (4, None, 2)


def test_top_k_per_group_with_a_hot_group(spark):
    rows = [("hot", f"s{i % 7}") for i in range(700)] + [("cold", "x"), ("cold", "y"), ("cold", "y")]
    df = spark.createDataFrame(rows, "g string, k string").repartition(5)
    got = top_k_per_group(df, "g", "k", 2, "n").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.rank, r.k, r.n))
    assert sorted(by_group["cold"]) == [(1, "y", 2), (2, "x", 1)]
    assert sorted(by_group["hot"]) == [(1, "s0", 100), (2, "s1", 100)]


def test_ordered_index_is_dense_and_independent_of_partitioning(spark):
    base = spark.range(0, 1000).select(F.col("id").cast("string").alias("p"))
    for parts in (1, 7):
        df = base.repartition(parts)
        out = ordered_index(df, [F.col("p").try_cast("bigint").asc_nulls_last(), F.col("p").asc()], "index")
        got = sorted((r["index"], r.p) for r in out.collect())
        assert got == [(i, str(i)) for i in range(1000)]


def test_keyed_sample_and_split_ignore_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") % 1300).alias("k"), F.col("id"))
    nulls = spark.createDataFrame([(None, -1), (None, -2)], "k bigint, id bigint")
    df = base.unionByName(nulls)
    one = {r.id for r in keyed_sample(df.repartition(1), "k", 0.05).collect()}
    four = {r.id for r in keyed_sample(df.repartition(4), "k", 0.05).collect()}
    assert one == four and 0 < len(one) < 5002
    train, test = keyed_split(df.repartition(3), "k")
    t1 = {r.id for r in train.collect()}
    t2 = {r.id for r in test.collect()}
    assert not (t1 & t2) and len(t1) + len(t2) == 5002
    keys_train = {r.k for r in train.collect()}
    keys_test = {r.k for r in test.collect()}
    assert not (keys_train & keys_test)


def test_duplicate_keys_counts_copies_and_versions(spark):
    rows = [
        (1, "a", "fy2015"),
        (1, "a", "fy2016"),
        (1, "b", "fy2016"),
        (2, None, "fy2017"),
        (2, None, "fy2017"),
        (3, "c", "fy2015"),
        (None, "x", "fy2015"),
        (None, "x", "fy2015"),
    ]
    df = spark.createDataFrame(rows, "n bigint, v string, src string")
    found = duplicate_keys(df, "n", "src", ["fy2015", "fy2016", "fy2017"]).collect()
    got = {r.n: (r.copies, r.versions, r.extracts) for r in found}
    assert got == {1: (3, 2, ["fy2015", "fy2016"]), 2: (2, 1, ["fy2017"])}


def test_latest_version_prefers_the_newest_extract(spark):
    rows = [(1, "a", "fy2015"), (1, "b", "fy2017"), (1, "c", "fy2017"), (2, "d", "fy2016"), (None, "z", "fy2017")]
    df = spark.createDataFrame(rows, "n bigint, v string, src string")
    rank = F.when(F.col("src") == "fy2015", 1).when(F.col("src") == "fy2016", 2).when(F.col("src") == "fy2017", 3)
    latest = latest_version(df, "n", "src", rank, ["fy2015", "fy2016", "fy2017"]).collect()
    got = {r.n: (r["__latest"], r.rows_in_latest, r.v) for r in latest}
    assert got == {1: ("fy2017", 2, "c"), 2: ("fy2016", 1, "d")}


def test_upsert_is_idempotent(spark):
    master = one_row_per_key(spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2")], "n bigint, v string"), "n")
    updates = spark.createDataFrame([(2, "new"), (2, "newer"), (3, "c"), (None, "rejected")], "n bigint, v string")
    once = upsert_by_key(master, updates, "n")
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, "newer"), (3, "c")]
    twice = upsert_by_key(once, updates, "n")
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
    counts = upsert_counts(master, updates, "n").first()
    assert tuple(counts) == (1, 1, 1, 3)


def test_rule_failures_include_zero_counts(spark):
    df = spark.createDataFrame([("a", None), ("a", 5), ("b", 7)], "g string, v int")
    checked = check_rules(df, {"missing_v": F.col("v").isNull(), "big_v": F.col("v") > 6})
    failures = rule_failures(checked, "g", ["a", "b", "c"], ["missing_v", "big_v"]).collect()
    got = {(r.g, r.rule): r.failed_rows for r in failures}
    assert got == {
        ("a", "missing_v"): 1,
        ("a", "big_v"): 0,
        ("b", "missing_v"): 0,
        ("b", "big_v"): 1,
        ("c", "missing_v"): 0,
        ("c", "big_v"): 0,
    }


def test_counts_of_rows_and_of_values(spark):
    df = spark.createDataFrame([("a", None), ("a", "x"), (None, "y"), ("b", None)], "`g.k` string, v string")
    rows = {r[0]: r[1] for r in count_rows_by(df, "g.k", name="n").collect()}
    values = {r[0]: r[1] for r in count_values_by(df, "g.k", "v", name="n").collect()}
    assert rows == {"a": 2, None: 1, "b": 1}
    assert values == {"a": 1, None: 1, "b": 0}


def test_operators_on_empty_input(spark):
    from curbside.operators.sketches import heavy_hitters

    empty = spark.createDataFrame([], "k string, t bigint")
    assert ordered_index(empty, [F.col("k").asc()], "index").count() == 0
    assert heavy_hitters(empty, "k", 0.01).count() == 0
    assert top_k(empty, "k", 3, "n").count() == 0


def test_keyed_sample_fraction_bounds(spark):
    df = spark.range(0, 500).select(F.col("id").alias("k"))
    assert keyed_sample(df, "k", 0.0).count() == 0
    assert keyed_sample(df, "k", 1.0).count() == 500
    train, test = keyed_split(df, "k", 1.0)
    assert (train.count(), test.count()) == (500, 0)
    with pytest.raises(ValueError):
        keyed_sample(df, "k", 1.5)


def test_a_profile_taken_during_a_write_equals_the_separate_one(spark, tmp_path):
    from curbside.operators.profiling import WriteProfile, null_counts, table_shape

    df = spark.createDataFrame([(1, None, "x"), (None, None, ""), (3, "b", None)], "`a b` int, `c.d` string, e string")
    profile = WriteProfile(df.repartition(3), df.columns)
    profile.watched.write.parquet(str(tmp_path / "t"))
    assert profile.shape(spark, "t").collect() == table_shape(df, "t").collect()
    assert sorted(profile.null_counts(spark).collect()) == sorted(null_counts(df).collect())
