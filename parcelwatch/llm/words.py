"""Words of a text as the operators on word sequences compare them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: str | Column) -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def word_hashes(text: str | Column) -> Column:
    """A 64-bit hash for each of ``words``."""
    return F.transform(words(text), lambda w: F.xxhash64(w))
