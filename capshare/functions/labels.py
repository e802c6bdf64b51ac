"""Column expressions for cleaning and comparing text labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(name: str, replacements: Iterable[tuple[str, str]]) -> Column:
    """Replace exact matches in the named column, leaving other values unchanged."""
    label = recoded = F.col(name)
    for old, new in replacements:
        recoded = F.when(label == old, new).otherwise(recoded)
    return recoded


def is_distinct_from(name: str, label: str) -> Column:
    """Return whether the named column differs from ``label``. Unlike ``!=``, this is true for null."""
    return ~F.col(name).eqNullSafe(label)


def normalize_letters(name: str) -> Column:
    """Keep only the ASCII letters in the named column and lowercase them."""
    return F.lower(F.regexp_replace(name, "[^A-Za-z]+", ""))
