"""Employee-code and free-text tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_code(col: Column | str) -> Column:
    """Remove every space character and upper-case; tabs and other white space stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.replace(c, F.lit(" "), F.lit("")))


def is_blank(col: Column | str) -> Column:
    """True when the text is NULL, empty or only space characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.length(F.btrim(c, F.lit(" "))), F.lit(0)) == 0
