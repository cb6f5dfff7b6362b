"""Column references that work for any column name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ref(name: str) -> Column:
    """Reference a top-level column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")
