"""White-space helpers shared by the cleaning and profiling jobs.

Spark's ``trim`` removes only spaces; court extracts also carry tabs and line
breaks, so these use regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def collapse_ws(col: Column | str) -> Column:
    """Trim, then collapse inner runs of white space to one space."""
    return F.regexp_replace(trim_ws(col), r"\s+", " ")

