"""Name cleaning for area labels such as ``"Travis County, TX"``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_area_name(col: Column | str) -> Column:
    """Text before the first comma, without a trailing `` County``."""
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring_index(c, ",", 1)
    return F.regexp_replace(head, r" County$", "")
