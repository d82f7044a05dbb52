"""Column expressions for composite keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# By default, `to_json` drops microseconds and formats timestamps in the session time zone.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def is_complete_key(key_columns: Iterable[str]) -> Column:
    """Return true if every key column is non-null. Keys containing a null never match."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in key_columns))


def digest(columns: Iterable[str]) -> Column:
    """Compute a SHA-256 hash of the full column values, for null-safe comparison of wide columns."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS), 256))
