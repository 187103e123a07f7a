"""Area keys.

A leaf area key has 8 digits: a 2-digit parent code and a 6-digit area code.
``00000000`` is the nation, ``PP000000`` a parent total and keys starting with
9 are multi-parent regions. Raw keys may carry quotes and spaces or have lost
leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_LENGTH = 8


def clean_area_key(col: Column | str, length: int = KEY_LENGTH) -> Column:
    """Strip double quotes and whitespace, then left-pad short keys with zeros.

    ``lpad`` would cut longer text, so only keys shorter than ``length`` are padded.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, r'["\s]', "")
    return F.when(F.length(stripped) < length, F.lpad(stripped, length, "0")).otherwise(stripped)


def is_good_key(key: Column | str, length: int = KEY_LENGTH) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.coalesce(k.rlike(f"^[0-9]{{{length}}}$"), F.lit(False))


def parent_of(key: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.substring(k, 1, 2)


def is_leaf(key: Column | str) -> Column:
    """A leaf area: not a nation or parent total (``..000000``), not a region (``9...``)."""
    k = F.col(key) if isinstance(key, str) else key
    return (~k.endswith("000000")) & (~k.startswith("9"))
