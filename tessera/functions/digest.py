"""Row digests for removing verbatim duplicates without shuffling whole rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(*cols: str) -> Column:
    """32-byte SHA-256 of the columns' values, nulls kept distinct from empty text.

    Two rows have the same digest when they agree on every column (a
    collision between different rows is negligible at any data size), so
    grouping on the digest plus the columns a report needs removes verbatim
    repeats while shuffling only those few columns.
    """
    encoded = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(encoded, 256))
