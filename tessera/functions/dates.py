"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_timestamp_ntz(text: Column, pattern: str) -> Column:
    """Timestamp without zone parsed from ``text`` with a datetime pattern; null when it does not match.

    The zone-free parse only runs on text the lenient parser accepted, so a
    malformed value gives null instead of failing under ANSI mode.
    """
    return F.when(F.try_to_timestamp(text, F.lit(pattern)).isNotNull(), F.to_timestamp_ntz(text, F.lit(pattern)))
