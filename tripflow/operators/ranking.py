"""Top-k, top-1 per group and deduplication.

Global top-k is planned as ``TakeOrderedAndProject`` (each task keeps its k
best rows; no full sort). Top-k per group filters ``row_number`` directly, so
Spark inserts a partial ``WindowGroupLimit`` before the shuffle and a hot
group sends only k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Total ascending order by ``keys``."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in the order ``by`` (give tie-breakers so the
    answer is deterministic)."""
    return df.orderBy(*by).limit(k)


def first_rows(df: DataFrame, order: Sequence[str | Column], n: int) -> DataFrame:
    """First ``n`` rows by an explicit order; Spark has no implicit row
    order."""
    return df.orderBy(*order).limit(n)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group of ``keys`` in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key (NULLs equal): the first in ``order``."""
    return top_k_per_group(df, keys, order, 1)


def rank_groups(df: DataFrame, by: Sequence[Column], k: int = 1, rank_col: str = "rank") -> DataFrame:
    """Rank rows globally and keep the first ``k``: the top-k is taken first
    (no full sort), then numbered."""
    top = df.orderBy(*by).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*by)))
