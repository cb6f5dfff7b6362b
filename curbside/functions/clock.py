"""Clock text such as ``0730A``: four digits, then ``A`` or ``P``.

Only the shape is checked, not the range: ``2575P`` is accepted and gives
hour 13, as the hour is the first two digits modulo 12, plus 12 after noon.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions._util import as_column

# Whole value: four ASCII digits then upper-case A or P. \z also rejects a
# trailing newline, which $ would let through.
CLOCK_PATTERN = r"\A[0-9]{4}[AP]\z"


def is_clock(c: Column | str) -> Column:
    """True when the text has the clock shape; null for null text."""
    return as_column(c).rlike(CLOCK_PATTERN)


def clock_token(c: Column | str) -> Column:
    """The text itself when it has the clock shape, else ``''``; null stays null."""
    c = as_column(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        is_clock(c), c
    ).otherwise(F.lit(""))


def clock_hour(c: Column | str) -> Column:
    """Hour of day 0 to 23 of clock text; null when the text is not a clock."""
    c = as_column(c)
    hour12 = c.substr(1, 2).try_cast("int") % 12
    afternoon = F.when(c.substr(5, 1) == "P", 12).otherwise(0)
    return F.when(is_clock(c), (hour12 + afternoon).cast("int"))
