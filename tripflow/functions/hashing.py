"""Content hashes and trip identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.timefmt import WALL_SECONDS, format_timestamp


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_hash(columns: Sequence[Column | str], separator: str = "") -> Column:
    """16-byte MD5 digest of the columns' text joined by ``separator``
    (none by default, so locations ``(1, 23)`` and ``(12, 3)`` collide);
    a NULL contributes the empty string.

    Text is a plain cast: integers give digits, timestamps give
    ``yyyy-MM-dd HH:mm:ss`` plus a fraction only when it is nonzero.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in columns]
    return F.unhex(F.md5(F.concat_ws(separator, *parts)))


def trip_id(columns: Sequence[Column | str]) -> Column:
    """Lower-case hex MD5 of the columns' text joined with no separator;
    NULL if any input is NULL. Pass times through :func:`timestamp_text`."""
    return F.md5(F.concat(*[_col(c).cast("string") for c in columns]))


def trip_id_skip_nulls(columns: Sequence[Column | str]) -> Column:
    """Like :func:`trip_id`, but a NULL input contributes nothing, so the
    result is never NULL."""
    return F.md5(F.concat_ws("", *[_col(c).cast("string") for c in columns]))


def timestamp_text(c: Column | str, pattern: str = WALL_SECONDS) -> Column:
    """Text of a timestamp in ``pattern`` (default ``yyyy-MM-dd HH:mm:ss``)."""
    return format_timestamp(c, pattern)
