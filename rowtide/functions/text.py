"""Normalization of user-entered text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters. Return null if the result is empty."""
    normalized = F.translate(
        F.trim(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(F.trim(text) != "", normalized)
