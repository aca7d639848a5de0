"""Comparing two tables whose rows have no order and no key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_GROUPS = 4096


def _differing_groups(a: DataFrame, b: DataFrame) -> list[int]:
    """Rows fall into groups by a hash of all their columns; these are the
    groups whose row counts or summed hashes differ. Only sums are shuffled."""
    halves = {"_high": F.shiftright("_hash", 32), "_low": F.col("_hash").bitwiseAND(0xFFFFFFFF)}
    sides = a.select(_row_hash(a), F.lit(1).alias("_side")).unionByName(b.select(_row_hash(b), F.lit(-1).alias("_side")))
    sums = [F.sum("_side")] + [F.sum(F.col("_side") * half) for half in halves.values()]
    totals = sides.groupBy((F.pmod("_hash", F.lit(_GROUPS))).alias("_group")).agg(*[s.alias(f"_sum{i}") for i, s in enumerate(sums)])
    return [r["_group"] for r in totals.where("_sum0 <> 0 OR _sum1 <> 0 OR _sum2 <> 0").select("_group").collect()]


def _row_hash(df: DataFrame) -> Column:
    # the hash passes over NULLs, so it also takes where they are
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns]).alias("_hash")


def differing_rows(a: DataFrame, b: DataFrame, tolerance: float = 0) -> int:
    """How many rows of either table have no counterpart in the other.

    Both have the same columns. NULL equals NULL, and a repeated row needs as
    many counterparts. With ``tolerance``, doubles may differ by that share of
    the larger one; rows that are equal in all other columns are then paired in
    order of their doubles, so these groups should be small, as in a report.
    Without it, 64-bit hashes first tell which rows may differ, and only those
    are compared in full: equal tables are told so without a shuffle of rows.
    """
    if not tolerance:
        b = b.select(*a.columns)
        groups = _differing_groups(a, b)
        if not groups:
            return 0
        a, b = (df.where(F.pmod(_row_hash(df), F.lit(_GROUPS)).isin(groups)) for df in (a, b))
        sides = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
        left_over = sides.groupBy(*a.columns).agg(F.abs(F.sum("_side")).alias("_n"))
        return left_over.agg(F.sum("_n")).first()[0] or 0
    doubles = [name for name, kind in a.dtypes if kind == "double"]
    exact = [name for name in a.columns if name not in doubles]
    place = F.row_number().over(Window.partitionBy(*exact).orderBy(*doubles, F.lit(0)))
    left, right = (df.select(F.struct(*exact, place.alias("_place")).alias("key"), F.struct(*doubles, F.lit(True).alias("_there")).alias(side))
                   for df, side in ((a, "a"), (b, "b")))

    def close(name: str):
        x, y = F.col("a")[name], F.col("b")[name]
        return x.eqNullSafe(y) | F.coalesce(F.abs(x - y) <= tolerance * F.greatest(F.abs(x), F.abs(y)), F.lit(False))

    same = reduce(lambda so_far, name: so_far & close(name), doubles, F.lit(True))
    pairs = left.join(right, left["key"].eqNullSafe(right["key"]), "full")
    missing = F.when(F.col("a").isNull() | F.col("b").isNull(), 1).when(same, 0).otherwise(2)
    return pairs.agg(F.sum(missing)).first()[0] or 0
