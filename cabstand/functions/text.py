"""Normalization of names and codes."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim, when


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``Trip_Pickup_DateTime`` to ``trip_pickup_date_time``."""
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name)
    return re.sub(r"[\W_]+", "_", words).strip("_").lower() or "unnamed"


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalize_base_number(text: Column) -> Column:
    """Trim and uppercase a for-hire base number. Return null if it is blank."""
    trimmed = trim(text)
    return when(trimmed != "", ascii_upper(trimmed))


def parse_base_number(text: Column) -> Column:
    """Return the normalized base number if it is one letter followed by digits, otherwise null."""
    return when(text.rlike(r"\A *[A-Za-z][0-9]+ *\z"), normalize_base_number(text))
