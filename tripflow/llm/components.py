"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Point both ends of every link, and all that points at its upper end,
    at the least identifier around the upper end."""
    least = links.groupBy("upper").agg(F.min("lower").alias("least"))
    joined = links.join(least, "upper")
    return joined.select(F.explode(F.array(
        F.struct(F.col("upper"), F.col("least").alias("lower")),
        F.struct(F.col("lower").alias("upper"), F.col("least").alias("lower")),
    )).alias("x")).select("x.*")


def _past_least(links: DataFrame) -> DataFrame:
    """Point every identifier above a node at the least one around that node."""
    around = links.unionByName(links.select(F.col("lower").alias("upper"), F.col("upper").alias("lower")))
    least = around.groupBy("upper").agg(F.min("lower").alias("least"))
    return around.join(least, "upper").where("lower > upper").select(
        F.col("lower").alias("upper"), F.least("upper", "least").alias("lower"))


def components(links: DataFrame) -> DataFrame:
    """Give every identifier that has a link the least one it can reach.

    ``links`` has two bigint columns, in either order and with repeats; rows
    with a null or equal ends are ignored. Returns ``id`` and ``component``.
    Alternating star contraction: each round is two grouped minima and joins,
    and the number of rounds grows with the logarithm of the longest chain.
    Only counts reach the driver.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    now = stored(links.where(a != b).select(F.greatest(a, b).alias("upper"), F.least(a, b).alias("lower")).distinct(), "links")
    mark = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("upper", "lower").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            return now.select(F.col("upper").alias("id"), F.col("lower").alias("component")).unionByName(
                now.select(F.col("lower").alias("id"), F.col("lower").alias("component"))).distinct()
        mark = state
        now = stored(_to_least(_past_least(now)).where("upper > lower").distinct(), "links")
