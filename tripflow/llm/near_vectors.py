"""Links embeddings of one label that point the same way.

Equal vectors become one. The rest of each label is dealt to shards of
bounded size, each with a navigable small-world graph, and every graph is
searched for the vectors of every shard of its label. A graph searches with
the beam that passed its recall audit, and links are verified in double
precision. Tasks return a count and one link per vector, never all pairs.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.components import components
from tripflow.llm.small_world import SmallWorld
from tripflow.llm.storage import read, stored

LEAST_COSINE = 0.93
SHARD_ROWS = 4096
# Vectors searched for at a time, which bounds the pairs in memory.
BLOCK_ROWS = 512


def _units(vectors: np.ndarray) -> np.ndarray:
    # scaled first, so that squares neither overflow nor vanish
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    """The graph of one shard, as a row that holds it."""
    shard = shard.sort_values("vec_id")
    vectors = np.stack(shard["embedding"].to_numpy()).astype(np.float64)
    first = shard.iloc[0]
    data = pickle.dumps((shard["vec_id"].to_numpy(), shard["copies"].to_numpy(), SmallWorld(_units(vectors), LEAST_COSINE).parts()))
    return pd.DataFrame({"label": [first["label"]], "width": [first["width"]], "shard": [first["shard"]], "graph": [data]})


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least node that each node reaches over the links (a, b)."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for one, other in zip(batch["graph"], batch["other"]):
            ids, copies, parts = pickle.loads(one)
            graph = SmallWorld.of_parts(parts)
            same, asked, start = one == other, graph.units, 0
            if not same:
                start = len(ids)
                more, more_copies, others = pickle.loads(other)
                ids, copies, asked = np.r_[ids, more], np.r_[copies, more_copies], others["units"]
            order = np.argsort(ids)  # roots are least by identifier
            place = np.argsort(order)
            every = np.arange(len(ids))
            root, links = every, np.zeros(len(ids))
            for i in range(0, len(asked), BLOCK_ROWS):
                b, a = graph.near(asked[i : i + BLOCK_ROWS])
                b = b + i + start
                if same:
                    a, b = a[a < b], b[a < b]
                if len(a):
                    links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                    root = _roots(len(ids), np.r_[every, place[a]], np.r_[root, place[b]])
            linked = links > 0
            yield pd.DataFrame({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[order][root][place][linked]})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Count and connect vectors with a cosine of 0.93 or more.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and
    ``label``. Only vectors of equal label and length are compared. A vector
    that is null, empty, zero or holds a null or non-finite component links
    with nothing, as does one with a null label. Returns ``vec_id``,
    ``n_links``, ``component_id`` (the smallest identifier reachable) and
    ``kept`` (whether that is its own). Repeated rows link with each other;
    other columns are ignored.
    """
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    sound = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    key = F.when(sound, F.xxhash64("embedding")).otherwise(F.xxhash64("vec_id"))
    vectors = vectors.select("*", sound.alias("sound"), key.alias("key"))
    whole = vectors.where("sound").groupBy("label", "key", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    whole = stored(whole.withColumn("width", F.size("embedding")), "vectors")
    shards = whole.groupBy("label", "width").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = whole.join(shards, ["label", "width"]).select(
        F.col("label").cast("string").alias("label"), "width", F.pmod(F.xxhash64("first_id"), "shards").alias("shard"), F.col("first_id").alias("vec_id"), "copies", "embedding")
    graphs = stored(dealt.groupBy("label", "width", "shard").applyInPandas(_build, "label string, width int, shard long, graph binary"), "graphs")
    others = graphs.select("label", "width", F.col("shard").alias("other_shard"), F.col("graph").alias("other"))
    tasks = graphs.join(others, ["label", "width"]).where("shard <= other_shard")
    tasks = tasks.repartition("label", "width", "shard", "other_shard").select("graph", "other")
    found = stored(tasks.mapInPandas(_search, "vec_id long, links long, root long"), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = whole.select(F.col("key"), "label", "embedding", "copies", F.col("first_id").alias("vec_id")).join(links, "vec_id", "left").join(
        components(found.select("vec_id", "root")).withColumnRenamed("id", "vec_id"), "vec_id", "left")
    known = known.select("label", "key", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    alone = vectors.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = vectors.where("sound").join(known, ["label", "key", "embedding"]).select("vec_id", "n_links", F.col("component").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_vectors(read(spark, folder, "embeddings"))
