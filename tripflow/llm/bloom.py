"""Bloom filters built and asked with Spark's own functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 10
HASHES = 3


@dataclass(frozen=True)
class Bloom:
    """A bitmap of ``size`` bits that travels with the query's plan.

    ``has`` is true for every key it was built from, and for few others.
    """

    bitmap: bytes
    size: int
    seed: int

    def has(self, key: Column) -> Column:
        found = F.lit(True)
        for place in _places(key, self.size, self.seed):
            byte = F.conv(F.hex(F.substring(F.lit(self.bitmap), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
            found = found & (F.getbit(byte, (place % 8).cast("int")) == 1)
        return found


def _places(key: Column, size: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed * HASHES + i), key), F.lit(size)) for i in range(HASHES)]


def build_bloom(keys: DataFrame, size: int, seed: int = 0) -> Bloom:
    """Filter of ``size`` bits over the one column of ``keys``."""
    places = keys.select(F.explode(F.array(*_places(F.col(f"`{keys.columns[0]}`"), size, seed))).alias("place"))
    # Spark's bitmaps count from 1 and cover 32768 places each
    part = F.bitmap_bucket_number(F.col("place") + 1)
    rows = places.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("place") + 1)).alias("bits")).collect()
    parts = {row["part"]: bytes(row["bits"]) for row in rows}
    return Bloom(b"".join(parts.get(i + 1, bytes(4096)) for i in range(-(-size // 32768))), size, seed)
