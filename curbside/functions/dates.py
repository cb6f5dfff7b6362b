"""Strict parsing of ``MM/dd/yyyy`` dates and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions._util import as_column

# Two-digit month, two-digit day, four-digit year and nothing else.
US_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
US_DATE_FORMAT = "MM/dd/yyyy"


def strict_us_date(c: Column | str) -> Column:
    """The date written as ``MM/dd/yyyy``, or null.

    ``3/9/2016``, ``2016-03-09``, ``02/30/2016``, an empty string, text with
    a time part and year ``0000`` all give null; far-future years are kept.
    """
    text = as_column(c).cast("string")
    shaped = text.rlike(US_DATE_PATTERN) & (text.substr(7, 4) != "0000")
    return F.when(shaped, F.try_to_date(text, US_DATE_FORMAT))


def any_date(c: Column | str) -> Column:
    """The date written in any form the extracts use, or null.

    Reads month/day/year with one or two digits for month and day,
    ``2016-03-09`` and ``20160309``, each with a four-digit year. Outer spaces
    and whatever follows the first inner space, such as a time, are ignored.
    """
    text = F.substring_index(F.trim(as_column(c).cast("string")), " ", 1)
    forms = {
        r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z": "M/d/yyyy",
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z": "yyyy-MM-dd",
        r"\A(?!0000)[0-9]{8}\z": "yyyyMMdd",
    }
    return F.coalesce(*[F.when(text.rlike(shape), F.try_to_date(text, form)) for shape, form in forms.items()])


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Year, month and day of a date column, as integers."""
    d = as_column(date)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}
