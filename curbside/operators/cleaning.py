"""Cleaning steps: sentinel codes, date parsing, sparse columns, null defaults."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.dates import strict_us_date
from curbside.operators._names import ref


def replace_values(df: DataFrame, mapping: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Replace exact values per column, e.g. ``{'plate_type': {'999': 'unknown'}}``.

    Matching is exact and case-sensitive; nulls stay null; absent columns are
    skipped.
    """
    replaced = {}
    for col, pairs in mapping.items():
        if col not in df.columns:
            continue
        expr = ref(col)
        out: Column | None = None
        for old, new in pairs.items():
            out = (F if out is None else out).when(expr == F.lit(old), F.lit(new))
        replaced[col] = out.otherwise(expr) if out is not None else expr
    return df.withColumns(replaced) if replaced else df


def parse_dates(
    df: DataFrame, cols: Iterable[str], parser: Callable[[Column], Column] = strict_us_date
) -> DataFrame:
    """Replace text date columns by parsed dates; unreadable text becomes null."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parser(ref(c)) for c in present}) if present else df


def null_fractions_row(df: DataFrame) -> DataFrame:
    """One row, one column per input column: its share of null rows.

    A single aggregate over one scan. Null when the input has no rows.
    """
    total = F.count(F.lit(1))
    return df.agg(
        *[F.try_divide(F.count_if(ref(c).isNull()), total).cast("double").alias(c) for c in df.columns]
    )


def sparse_columns(df: DataFrame, threshold: float) -> list[str]:
    """Columns whose null share is strictly above ``threshold``.

    Runs one aggregate and brings back one number per column.
    """
    row = null_fractions_row(df).first()
    if row is None:
        return []
    return [c for c in df.columns if row[c] is not None and row[c] > threshold]


def drop_sparse_columns(df: DataFrame, threshold: float) -> tuple[DataFrame, list[str]]:
    """Drop columns more than ``threshold`` null; also returns their names."""
    dropped = sparse_columns(df, threshold)
    return df.drop(*dropped), dropped


def _default_literal(value, data_type: T.DataType) -> tuple[Column, bool]:
    """The default as a literal of the column's type, and whether the column must become text."""
    if isinstance(value, str) and not isinstance(data_type, T.StringType):
        return F.lit(value), True
    if isinstance(data_type, T.StringType):
        return F.lit(str(value)), False
    return F.lit(value).cast(data_type), False


def fill_defaults(df: DataFrame, defaults: Mapping[str, object], strict: bool = False) -> DataFrame:
    """Replace nulls by per-column defaults.

    A text default on a numeric column turns that column into text, numbers
    written as decimal digits, so that the default fits. A number given for a
    text column is filled as its text. Non-null values are never changed.
    Defaults for absent columns are ignored, or raise with ``strict``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in defaults if c not in types]
    if strict and missing:
        raise KeyError(f"no such columns to fill: {missing}")
    filled = {}
    for col, value in defaults.items():
        if col not in types:
            continue
        literal, to_text = _default_literal(value, types[col])
        expr = ref(col).cast("string") if to_text else ref(col)
        filled[col] = F.coalesce(expr, literal)
    return df.withColumns(filled) if filled else df


def complete_rows(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """The given columns of rows where none of them is null (or NaN)."""
    cols = list(cols)
    return df.select(*[ref(c) for c in cols]).na.drop(how="any")
