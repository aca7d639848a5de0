"""Joins to the small lookups, and the anti-join of incremental loads.

Spark broadcasts a lookup when its size in bytes is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def zone_lookup(zones: DataFrame, prefix: str, columns=("Zone",)) -> DataFrame:
    """Zones keyed by ``<prefix>_id`` with the chosen columns renamed
    ``<prefix>_<column lower-case>``."""
    return zones.select(
        F.col("LocationID").alias(f"{prefix}_id"),
        *[F.col(c).alias(f"{prefix}_{c.lower()}") for c in columns],
    )


def join_pickup_zone(trips: DataFrame, zones: DataFrame, on: str = "PULocationID",
                     how: str = "inner", columns=("Zone",)) -> DataFrame:
    """Add the pickup zone's columns. The zone key is cast to the trip key's
    type, so a text key from CSV still matches."""
    z = zone_lookup(zones, "pickup", columns)
    key_type = dict(trips.dtypes)[on]
    return trips.join(z, trips[on] == z["pickup_id"].cast(key_type), how).drop("pickup_id")


def join_both_zones(trips: DataFrame, zones: DataFrame, pickup: str = "PULocationID",
                    dropoff: str = "DOLocationID", how: str = "inner",
                    columns=("Zone",)) -> DataFrame:
    """Join the zone lookup twice, as pickup and as drop-off zone."""
    pz = zone_lookup(zones, "pickup", columns)
    dz = zone_lookup(zones, "dropoff", columns)
    out = trips.join(pz, trips[pickup] == pz["pickup_id"], how)
    out = out.join(dz, out[dropoff] == dz["dropoff_id"], how)
    return out.drop("pickup_id", "dropoff_id")


def left_join_payment(trips: DataFrame, lookup: DataFrame, on: str = "payment_type") -> DataFrame:
    """Add ``payment_type_description``; unknown codes get NULL."""
    p = (
        lookup.select(
            F.col("payment_type_id").alias("_pid"),
            F.col("payment_type_name").alias("payment_type_description"),
        )
    )
    return trips.join(p, trips[on] == p["_pid"], "left").drop("_pid")


def right_join_zones(trip_totals: DataFrame, zones: DataFrame, on: str = "PULocationID") -> DataFrame:
    """Keep every zone, with the (already aggregated) trip figures or NULL.

    Aggregate the trips first: the preserved side of an outer join cannot be
    broadcast, so the small zone lookup is what gets shuffled against the
    small aggregate.
    """
    return trip_totals.join(zones, trip_totals[on] == zones["LocationID"], "right")


def anti_join_new_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``source`` whose ``key`` is absent from ``target`` (the
    not-matched rows of a merge). Only the key column of the target is read."""
    return source.join(target.select(key).distinct(), key, "left_anti")
