"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_services(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; a column missing from one frame is NULL
    there (yellow rows get a NULL ``ehail_fee``)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
