"""Name matching the way the warehouse's database compares text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-insensitive collation; white space stays significant.
NAME_COLLATION = "UNICODE_CI_AI"


def name_matches(col: Column, name: str) -> Column:
    """True where ``col`` equals ``name`` ignoring case and accents."""
    return F.collate(col, NAME_COLLATION) == F.lit(name)
