"""Display formatting with a fixed text for missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_value(col: Column | str, style: str = "fixed1", default: str = "n/a") -> Column:
    """Render a number as text: ``fixed1``, ``signed1``, ``grouped`` or ``currency``."""
    c = F.col(col) if isinstance(col, str) else col
    rounded = F.round(c, 1)
    if style == "fixed1":
        text = F.format_string("%.1f", rounded)
    elif style == "signed1":
        text = F.format_string("%+.1f", rounded)
    elif style == "grouped":
        text = F.format_number(F.round(c, 0), 0)
    elif style == "currency":
        text = F.concat(F.lit("$"), F.format_number(F.round(c, 0), 0))
    else:
        raise ValueError(f"unknown style {style}")
    return F.when(c.isNotNull(), text).otherwise(F.lit(default))
