"""Ticket versions: repeated numbers, the current row per number, and upserts.

Picks among several rows of one key are made with ``max(struct(...))``,
which is deterministic, so reruns and re-applied upserts give the same rows.
Such picks run as sort-based aggregates (Spark keeps no text in a hash
buffer), with a partial step before the shuffle; counts are hash
aggregates. No key's rows are ever collected into one list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.operators._names import ref


def tag_bits(tag: Column, tags: Sequence[str]) -> Column:
    """One bit per known tag value (in the given order)."""
    out = None
    for i, name in enumerate(tags):
        out = (F if out is None else out).when(tag == name, F.lit(1 << i))
    return out.otherwise(F.lit(0))


def tags_from_bits(mask: Column, tags: Sequence[str]) -> Column:
    """Sorted array of the tag values whose bit is set."""
    named = sorted(enumerate(tags), key=lambda p: p[1])
    return F.array_compact(
        F.array(*[F.when(mask.bitwiseAND(F.lit(1 << i)) != 0, F.lit(n)) for i, n in named])
    )


def duplicate_keys(df: DataFrame, key: str, tag: str, tags: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows: ``copies``, distinct ``versions`` and the ``tag`` values.

    Versions compare all columns except ``tag``, nulls equal. Only the key and
    a digest of the row are shuffled. The first aggregate combines exact
    repeats; the second counts versions per key.
    Null keys are left out.
    """
    cols = [c for c in df.columns if c != tag]
    versions = (
        df.where(ref(key).isNotNull())
        .select(ref(key), ref(tag), F.unhex(F.sha2(F.to_json(F.struct(*[ref(c) for c in cols])), 256)).alias("__row"))
        .groupBy(ref(key), "__row")
        .agg(F.count(F.lit(1)).alias("__n"), F.bit_or(tag_bits(ref(tag), tags)).alias("__mask"))
        .select(ref(key), "__n", "__mask")
    )
    per_key = versions.groupBy(ref(key)).agg(
        F.sum("__n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.bit_or("__mask").alias("__mask"),
    )
    return per_key.where(F.col("copies") >= 2).select(
        ref(key), "copies", "versions", tags_from_bits(F.col("__mask"), tags).alias("extracts")
    )


def latest_version(df: DataFrame, key: str, tag: str, rank: Column, tags: Sequence[str]) -> DataFrame:
    """One row per non-null key, taken from its highest-``rank`` tag.

    ``rank`` is a column over ``tag`` and ``tags`` lists the tag values. The
    result has the key, ``__latest`` (the winning tag), ``rows_in_latest``
    (rows of the key with that tag) and the other columns of the kept row:
    among several rows of the winning tag, the greatest by value, so the
    choice is fixed. One aggregation does it all: the maximum of
    (rank, row) picks the row, and per-tag row counts give its count, so
    the rows are shuffled once.
    """
    fields = [c for c in df.columns if c not in (key, tag)]
    picked = df.where(ref(key).isNotNull()).groupBy(ref(key)).agg(
        F.max(F.struct(rank.alias("__rank"), ref(tag).alias("__tag"), *[ref(c) for c in fields])).alias("__best"),
        *[F.count_if(ref(tag) == name).alias(f"__n{i}") for i, name in enumerate(tags)],
    )
    latest = F.col("__best.__tag")
    count = None
    for i, name in enumerate(tags):
        count = (F if count is None else count).when(latest == name, F.col(f"__n{i}"))
    return picked.select(
        ref(key),
        latest.alias("__latest"),
        count.alias("rows_in_latest"),
        *[F.col("__best")[c].alias(c) for c in fields],
    )


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Rows with a non-null key, one per key, the greatest by value where several exist."""
    fields = [c for c in df.columns if c != key]
    picked = df.where(ref(key).isNotNull()).groupBy(ref(key)).agg(
        F.max(F.struct(*[ref(c) for c in fields])).alias("__row")
    )
    return picked.select(ref(key), *[F.col("__row")[c].alias(c) for c in fields])


def upsert_by_key(master: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """``master`` with ``updates`` merged in by ``key``.

    Update rows with a null key are rejected. A key absent from the master
    is inserted; a present one has its row replaced by an update version
    (one fixed version where updates repeat the key). Applying the same
    updates again changes nothing.
    """
    incoming = one_row_per_key(updates.select(*master.columns), key)
    kept = master.join(incoming.select(ref(key)), on=key, how="left_anti")
    return kept.unionByName(incoming)


def upsert_counts(master: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """One row: ``inserted_keys``, ``matched_keys``, ``rejected_rows``, ``master_keys``.

    Only key columns are shuffled: the distinct keys of both sides meet in
    one full outer join.
    """
    def keys(df: DataFrame, flag: str) -> DataFrame:
        present = df.select(ref(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
        return present.withColumn(flag, F.lit(True))

    old, new = keys(master, "__old"), keys(updates, "__new")
    both = old.join(new, on="__k", how="full_outer")
    rejected = updates.agg(F.count_if(ref(key).isNull())).scalar()
    return both.agg(
        F.count_if(F.col("__new") & F.col("__old").isNull()).alias("inserted_keys"),
        F.count_if(F.col("__new") & F.col("__old")).alias("matched_keys"),
        rejected.alias("rejected_rows"),
        F.count(F.lit(1)).alias("master_keys"),
    )
