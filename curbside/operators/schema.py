"""Schema alignment of extracts whose columns and types drift.

Columns are matched by exact, case-sensitive name. Where inputs disagree on a
type, integers widen to the widest integer, other numbers to double, and
anything else becomes text, with numbers written as decimal digits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.operators._names import ref

_INTEGER_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def common_type(types: Sequence[T.DataType]) -> T.DataType:
    """The type all given types convert to without losing values."""
    first = types[0]
    if all(t == first for t in types):
        return first
    if all(type(t) in _INTEGER_WIDTH for t in types):
        return max(types, key=lambda t: _INTEGER_WIDTH[type(t)])
    if all(isinstance(t, T.NumericType) for t in types):
        return T.DoubleType()
    return T.StringType()


def shared_fields(frames: Sequence[DataFrame]) -> list[T.StructField]:
    """Fields whose name is in every input, in the first input's order, widened."""
    if not frames:
        raise ValueError("at least one input is needed")
    schemas = [{f.name: f.dataType for f in df.schema.fields} for df in frames]
    names = [f.name for f in frames[0].schema.fields if all(f.name in s for s in schemas)]
    if not names:
        raise ValueError("the inputs share no column")
    return [T.StructField(n, common_type([s[n] for s in schemas]), True) for n in names]


def conform(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """Select the given fields from ``df`` by name, casting where types differ."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = []
    for f in fields:
        col = ref(f.name) if f.name in types else F.lit(None)
        if types.get(f.name) != f.dataType:
            col = col.cast(f.dataType)
        cols.append(col.alias(f.name))
    return df.select(*cols)


def union_aligned(
    frames: Mapping[str, DataFrame] | Sequence[DataFrame], tag_column: str | None = None
) -> DataFrame:
    """``UNION ALL`` of the inputs on their shared columns, repeats kept.

    With a mapping and ``tag_column``, each row also carries the name of the
    input it came from. The union is a plain concatenation of scans: no
    shuffle, and filters and column pruning still reach every scan.
    """
    named = list(frames.items()) if isinstance(frames, Mapping) else list(enumerate(frames))
    fields = shared_fields([df for _, df in named])
    parts = []
    for name, df in named:
        part = conform(df, fields)
        if tag_column is not None:
            part = part.withColumn(tag_column, F.lit(str(name)))
        parts.append(part)
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged


def shared_columns_report(spark: SparkSession, frames: Sequence[DataFrame]) -> DataFrame:
    """One row per shared column: name, 1-based position and widened type."""
    rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(shared_fields(frames))]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string")


def schema_drift(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column name seen anywhere and per input.

    ``present``, ``position`` (1-based) and ``data_type`` describe the column in
    that input; ``drifted`` is true when the name is missing from some input
    or its type differs between inputs. Only schemas are read.
    """
    schemas = {name: df.schema.fields for name, df in frames.items()}
    names: list[str] = []
    for fields in schemas.values():
        names.extend(f.name for f in fields if f.name not in names)
    rows = []
    for col in names:
        seen = {}
        for name, fields in schemas.items():
            for pos, f in enumerate(fields):
                if f.name == col:
                    seen[name] = (pos + 1, f.dataType.simpleString())
        drifted = len(seen) < len(schemas) or len({t for _, t in seen.values()}) > 1
        for name in schemas:
            pos, typ = seen.get(name, (None, None))
            rows.append((col, name, name in seen, pos, typ, drifted))
    return spark.createDataFrame(
        rows,
        "column_name string, source_extract string, present boolean, position int, "
        "data_type string, drifted boolean",
    )
