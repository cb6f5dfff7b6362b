"""Time series per key: gaps filled, and lasting changes of level found."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators._names import ref

# Departures beyond this many standard deviations times the root of the length
# are taken for a change of level (5% of series without one exceed it).
SHIFT_BOUND = 1.36


def filled_series(
    counts: DataFrame, key: str, time: str, value: str, first: dt.date, last: dt.date, step: str = "1 day"
) -> DataFrame:
    """Per ``key`` one array of ``value`` for every step from ``first`` to ``last``, 0 where there is no row.

    ``counts`` has at most one row per key and time. An array holds one
    element per step of the calendar, so its size does not grow with the data.
    The times stand in the array ``time``, the values in ``value``.
    """
    by_time = F.map_from_entries(F.collect_list(F.struct(ref(time), ref(value))))
    steps = F.sequence(F.lit(first), F.lit(last), F.expr(f"interval {step}"))
    known = counts.groupBy(ref(key)).agg(by_time.alias("known"))
    return known.select(
        ref(key),
        steps.alias(time),
        F.transform(steps, lambda t: F.coalesce(F.try_element_at("known", t), F.lit(0))).alias(value),
    )


def split_positions(values: np.ndarray) -> list[int]:
    """Where the level of a series changes for good, by cumulative sums.

    A span splits where its running total departs most from an even share, the
    earliest such place on ties, if the departure exceeds :data:`SHIFT_BOUND`
    times the root of its length times its standard deviation; both parts are
    then searched likewise. Whole numbers are compared exactly.
    """
    found, spans = [], [(0, len(values))]
    while spans:
        start, end = spans.pop()
        span = values[start:end].astype(np.int64)
        n = len(span)
        if n < 2:
            continue
        total = int(span.sum())
        departures = np.abs(n * np.cumsum(span)[:-1] - np.arange(1, n) * total)
        place = int(np.argmax(departures))
        spread = n * sum(int(x) * int(x) for x in span) - total * total
        if int(departures[place]) ** 2 * 10_000 > round(SHIFT_BOUND * 100) ** 2 * n * spread:
            middle = start + place + 1
            found.append(middle)
            spans += [(start, middle), (middle, end)]
    return sorted(found)


def level_shifts(series: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """One row per lasting change of level: ``key``, ``shift_date``, mean value before and after it.

    ``series`` is a :func:`filled_series`. The means cover the stretch up to the
    neighbouring changes or the ends of the series.
    """

    @F.pandas_udf("array<struct<place: int, before: double, after: double>>")
    def shifts(all_values: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in all_values:
            rows = []
            for values in batch:
                edges = [0, *split_positions(values), len(values)]
                means = [float(values[a:b].mean()) for a, b in zip(edges, edges[1:], strict=False)]
                rows.append([(e, *m) for e, m in zip(edges[1:-1], zip(means, means[1:], strict=False), strict=True)])
            yield pd.Series(rows)

    found = series.withColumn("shift", F.explode(shifts(ref(value))))
    return found.select(
        ref(key),
        F.get(ref(time), F.col("shift.place")).alias("shift_date"),
        F.col("shift.before").alias("before"),
        F.col("shift.after").alias("after"),
    )
