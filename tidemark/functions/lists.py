"""List columns flattened to text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_to_string(col: Column, sep: str = ",") -> Column:
    """Join list elements with ``sep``: null elements skipped, empty ones kept, null list stays null."""
    return F.array_join(col, sep)
