"""Text keys that fold spelling differences of case and spacing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions._util import as_column


def fold_spacing_and_case(c: Column | str) -> Column:
    """Trim, collapse inner white space to one space, upper-case; empty gives null.

    White space is Unicode white space, so a no-break space counts too.
    """
    folded = F.upper(F.trim(F.regexp_replace(as_column(c), r"(?U)\s+", " ")))
    return F.when(folded != "", folded)
