"""Time helpers that do not depend on the session time zone.

Feeds carry UTC instants. Instants given as text and calendar days are
resolved in UTC explicitly, so a session set to another zone computes the
same answers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_HAS_ZONE = re.compile(r"(Z|[+-]\d{2}:?\d{2}|UTC)$")

MICROS_PER_DAY = 86_400_000_000


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC unless the text names its own offset."""
    t = text.strip()
    if not _HAS_ZONE.search(t):
        t = t + "+00:00"
    return F.lit(t).cast("timestamp")


def utc_date(c: Column | str) -> Column:
    """Calendar day of an instant in UTC."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))
