"""Column functions: clock times, strict dates, keyed buckets and text keys.

Each function takes and returns a :class:`pyspark.sql.Column` built from
Spark's own expressions, so it stays inside whole-stage code generation.
"""

from curbside.functions.buckets import key_bucket, key_text
from curbside.functions.clock import clock_hour, clock_token, is_clock
from curbside.functions.dates import calendar_parts, strict_us_date
from curbside.functions.text import fold_spacing_and_case

__all__ = [
    "calendar_parts",
    "clock_hour",
    "clock_token",
    "fold_spacing_and_case",
    "is_clock",
    "key_bucket",
    "key_text",
    "strict_us_date",
]
