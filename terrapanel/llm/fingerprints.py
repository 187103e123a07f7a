"""Document fingerprints: the k smallest hashes of a text's word shingles.

Fingerprints are arrays of longs in rising order. Those of a document's parts
merge into that of the whole (but for shingles across the cuts), and two of them
estimate resemblance, containment and the number of distinct shingles. Everything
is a Spark expression, so a fingerprint is computed where the text is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
SMALLEST = 128


def fingerprint(docs: DataFrame, text: str, name: str, k: int = SMALLEST) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as column ``name``, replacing one of that name.

    Words are in lower case and end at white space. A text of fewer than five words
    is one shingle; null, empty and blank texts have an empty fingerprint.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    hashed = docs.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    starts = F.sequence(F.lit(1), F.greatest(F.size(name) - (WORDS - 1), F.lit(1)))
    shingles = F.transform(starts, lambda i: F.xxhash64(F.slice(name, i, F.lit(WORDS))))
    smallest = F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)
    return hashed.withColumn(name, F.when(F.size(name) > 0, smallest).otherwise(F.array().cast("array<long>")))


def merge(a: Column | str, b: Column | str, k: int = SMALLEST) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column | str, b: Column | str, k: int = SMALLEST) -> Column:
    """The estimated Jaccard similarity of the shingle sets, exact if they have ``k`` shingles together at most; 1.0 for two empty ones."""
    whole = merge(a, b, k)
    return F.when(F.size(whole) == 0, 1.0).otherwise(F.size(F.array_intersect(F.array_intersect(whole, a), b)) / F.size(whole))


def distinct_shingles(a: Column | str, k: int = SMALLEST) -> Column:
    """The estimated number of distinct shingles, exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column | str, b: Column | str, k: int = SMALLEST) -> Column:
    """The estimated share of ``a``'s shingles that ``b`` has too; 1.0 if ``a`` is empty."""
    both = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(F.col(a) if isinstance(a, str) else a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def spelled(a: Column | str) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")
