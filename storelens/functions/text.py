"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_count(col: Column | str) -> Column:
    """Number of whitespace-separated tokens; 0 for NULL or empty text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.size(F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"(?U)\S+"), 0)).cast("long")
