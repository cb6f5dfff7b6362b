"""Rankings: top-k overall, top-k per group, and dense ordered indexes.

Ties always break on the ranked value ascending, nulls last, so results are
the same on every run and in every engine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators._names import ref
from curbside.session import checkpointed, ensure_checkpoint_dir

_PART_BITS = 33


def rank_top(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1 to k.

    Spark plans this as a per-partition top-k followed by a final top-k over
    at most k rows per partition, so no stage sorts the whole input.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def top_k(
    df: DataFrame,
    key: str,
    k: int,
    count_name: str = "count",
    counted: str | None = None,
) -> DataFrame:
    """The ``k`` most frequent values of ``key``: rank, key, count.

    Counts rows, or non-null values of ``counted`` when given. Null is a
    group of its own and ranks like any other value.
    """
    n = F.count(F.lit(1)) if counted is None else F.count(ref(counted))
    return top_counted(df.groupBy(ref(key)).agg(n.alias(count_name)), key, k, count_name)


def top_counted(counts: DataFrame, key: str, k: int, count_name: str = "count") -> DataFrame:
    """:func:`top_k` of a table that already holds one count per ``key``."""
    ranked = rank_top(counts, [F.col(count_name).desc(), ref(key).asc_nulls_last()], k)
    return ranked.select(F.col("rank").cast("int"), ref(key), count_name)


def top_k_per_group(
    df: DataFrame,
    group: str,
    key: str,
    k: int,
    count_name: str = "count",
) -> DataFrame:
    """For every ``group`` value, its ``k`` most frequent ``key`` values.

    After the (group, key) count, Spark inserts a partial top-k per group in
    every map task before the shuffle, so even a group holding a third of
    all rows sends at most k rows per task to its reducer.
    """
    counts = df.groupBy(ref(group), ref(key)).agg(F.count(F.lit(1)).alias(count_name))
    return top_counted_per_group(counts, group, key, k, count_name)


def top_counted_per_group(counts: DataFrame, group: str, key: str, k: int, count_name: str = "count") -> DataFrame:
    """:func:`top_k_per_group` of a table that already holds one count per pair."""
    w = Window.partitionBy(ref(group)).orderBy(F.col(count_name).desc(), ref(key).asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(ref(group), F.col("rank").cast("int"), ref(key), count_name)


def ordered_index(df: DataFrame, order: Sequence[Column], name: str = "index") -> DataFrame:
    """Add a dense 0-based position of each row in ``order``.

    A distributed index, like ``zipWithIndex``: the rows are range-sorted,
    each row gets its partition and offset, the sorted rows are checkpointed
    to the shared checkpoint folder so both passes see one fixed layout, and
    a prefix sum over the per-partition counts (one row per partition, a
    bounded broadcast) turns offsets into global positions. No step gathers
    the table in one task. ``order`` must be a total order for the index to
    be reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    low_mask = (1 << _PART_BITS) - 1
    sorted_rows = df.orderBy(*order).withColumn("__row_id", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("__row_id"), _PART_BITS)
    sizes = sorted_rows.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    indexed = sorted_rows.join(F.broadcast(offsets), part == F.col("__part"))
    position = (F.col("__offset") + F.col("__row_id").bitwiseAND(F.lit(low_mask))).cast("bigint")
    return indexed.withColumn(name, position).drop("__row_id", "__part", "__offset")


def counts_by_each(
    df: DataFrame,
    keys: Sequence[str],
    count_name: str = "count",
    counted: str | None = None,
    also: Mapping[str, Column] | None = None,
) -> dict[str, DataFrame]:
    """Rows (or non-null ``counted`` values) per value of each key, from one aggregation.

    A single ``GROUPING SETS`` aggregate counts every key at once, with
    map-side partial counts for each, and is checkpointed to the shared
    folder; the per-key tables are then read from that small result, so the
    input is scanned once however many keys are counted. Null is a group.
    ``also`` names further aggregates to compute for every value.
    """
    also = also or {}
    n = F.count(F.lit(1)) if counted is None else F.count(ref(counted))
    cols = [ref(k) for k in keys]
    sets = df.groupingSets([[c] for c in cols], *cols).agg(
        n.alias(count_name), *[column.alias(name) for name, column in also.items()], *[F.grouping(c).alias(f"__g{i}") for i, c in enumerate(cols)]
    )
    sets = checkpointed(sets)
    return {
        key: sets.where(F.col(f"__g{i}") == 0).select(ref(key), count_name, *also)
        for i, key in enumerate(keys)
    }


def top_k_each(
    df: DataFrame, keys: Sequence[str], k: int, count_name: str = "count", counted: str | None = None
) -> dict[str, DataFrame]:
    """:func:`top_k` for several keys from one scan of ``df``."""
    out = {}
    for key, counts in counts_by_each(df, keys, count_name, counted).items():
        out[key] = top_counted(counts, key, k, count_name)
    return out
