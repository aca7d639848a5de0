"""Mixes overlapping sources to target sizes.

Documents are summed by the set of sources they belong to. A minimum-cost
flow routes the words of each set to the quotas of its sources, where every
repetition of a document costs more than the one before. Seeded hashes then
choose which documents fill a partial pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import read, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
SEED = 17
# Hash ranges a set's documents are summed in, to find where a pass ends.
RANGES = 4096


def min_cost_flow(arcs: list[tuple[object, object, int, int]], start: object, end: object) -> list[int]:
    """Flow on each arc ``(from, to, capacity, cost)`` of a cheapest largest
    flow, by successive shortest paths."""
    left = [x for _, _, capacity, _ in arcs for x in (capacity, 0)]
    hops = [x for a, b, _, cost in arcs for x in ((a, b, cost), (b, a, -cost))]
    while True:
        dist, via = {start: 0}, {}
        changed = True
        while changed:
            changed = False
            for i, (a, b, cost) in enumerate(hops):
                if left[i] and a in dist and dist[a] + cost < dist.get(b, float("inf")):
                    dist[b], via[b], changed = dist[a] + cost, i, True
        if end not in dist:
            return left[1::2]
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = hops[via[node]][0]
        amount = min(left[i] for i in path)
        for i in path:
            left[i] -= amount
            left[i ^ 1] += amount


def route(capacities: dict[tuple, int], quotas: dict[str | None, int], passes: int = MAX_PASSES) -> dict[tuple, int]:
    """Words to take from each set of sources, so that quotas are filled as
    far as ``passes`` allow with as few repetitions as possible."""
    arcs: list[tuple[object, object, int, int]] = []
    for sources, words in capacities.items():
        arcs += [("start", ("set", sources), words, n * n) for n in range(passes)]
        arcs += [(("set", sources), ("source", s), passes * words, 0) for s in sources]
    arcs += [(("source", s), "end", quota, 0) for s, quota in quotas.items()]
    taken = dict.fromkeys(capacities, 0)
    for (a, b, _, _), flow in zip(arcs, min_cost_flow(arcs, "start", "end")):
        if a == "start":
            taken[b[1]] += flow
    return taken


def shared_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most: float = MAX_PASSES) -> dict[str | None, float]:
    """Split ``total_share`` of all words over the sources by weight.

    Sources take the weights in turn, by code point and null last. None gets
    over ``most`` times its size; what is above goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    while True:
        rest = [name for name in names if name not in targets]
        words = total_share * sum(sizes.values()) - sum(targets.values())
        share = {name: words * weight[name] / sum(weight[n] for n in rest) for name in rest}
        full = [name for name in rest if share[name] > most * sizes[name]]
        if not full:
            return targets | share
        targets |= {name: float(most * sizes[name]) for name in full}


def mix(docs: DataFrame, quotas: dict[str | None, float], passes: int = MAX_PASSES, seed: int = SEED,
        carried: Sequence[str] = ()) -> DataFrame:
    """Choose how many copies of each document a mix takes.

    ``docs`` has ``doc_id``, ``size`` (words; null counts as 0) and
    ``sources``, the array of all sources that hold the document (null is a
    source of its own). Returns ``doc_id``, ``size``, ``sources`` (distinct
    and sorted), ``copies``, from 0 to ``passes``, and the columns named in
    ``carried``. Other columns are ignored. Repeated rows are separate
    documents. The same rows and seed give the same mix, up to which of the
    rows with equal identifier and size it takes. The driver sees one row per set of sources, never
    documents.
    """
    turn = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40))
    docs = docs.select("doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"), F.sort_array(F.array_distinct("sources")).alias("sources"), turn.alias("turn"), *carried)
    docs = docs.withColumn("range", (F.col("turn") / ((1 << 40) // RANGES)).cast("int"))
    ranges = docs.groupBy("sources", "range").agg(F.sum("size").alias("words"))
    sets = ranges.groupBy("sources").agg(F.sum("words").alias("words"))
    capacities = {tuple(row["sources"] or ()): row["words"] for row in sets.collect()}
    taken = route(capacities, {source: round(quota) for source, quota in quotas.items()}, passes)
    plan = [(list(sources), *divmod(words, max(capacities[sources], 1))) for sources, words in taken.items()]
    plan = docs.sparkSession.createDataFrame(plan, "sources array<string>, whole int, part long")

    # the range in which the partial pass of each set ends
    so_far = F.sum("words").over(Window.partitionBy("sources").orderBy("range"))
    ends = ranges.withColumn("after", so_far).join(plan, "sources").where("after > part and part > 0").groupBy("sources").agg(
        F.min_by(F.struct("range", (F.col("part") - F.col("after") + F.col("words")).alias("room")), "range").alias("end"))
    # one row per set of sources, as many as the driver has just routed
    placed = docs.join(F.broadcast(plan.join(ends, "sources", "left")), "sources")
    last = placed.where("range = end.range")
    middle = F.sum("size").over(Window.partitionBy("sources").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    last = last.withColumn("again", middle <= F.col("end.room"))
    others = placed.where("end is null or range != end.range").withColumn("again", F.coalesce(F.col("range") < F.col("end.range"), F.lit(False)))
    return last.unionByName(others).select("doc_id", "size", "sources", (F.col("whole") + F.col("again").cast("int")).alias("copies"), *carried)


def word_count(text: Column | str) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_by_weight(docs: DataFrame, carried: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Mix documents of one ``source`` each to the production targets.

    Returns the mix, with the columns named in ``carried``, and a row per
    source with its size and target.
    """
    sized = stored(docs.select("doc_id", word_count("text").alias("size"), F.array("source").alias("sources"), *carried), "sizes")
    sizes = {row["source"]: row["words"] for row in sized.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("words")).collect()}
    targets = shared_targets(sizes)
    rows = [([name], sizes[name], float(targets[name])) for name in sizes]
    return mix(sized, targets, carried=carried), docs.sparkSession.createDataFrame(rows, "sources array<string>, source_size long, target double")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the production mix takes of every document."""
    mixed, sources = mix_by_weight(read(spark, folder, "documents"))
    return mixed.join(F.broadcast(sources), "sources").select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
