"""Judges page addresses by host and path rules, without a join per page.

The rules are held in a cascade of Bloom filters. The first level encodes the
listed keys; the next the keys of the corpus that the first lets through by
mistake; the next the listed keys that this one would wrongly hold back, and
so on until no mistake is left. For every key the corpus has, the level that
stops it tells exactly whether it is listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.bloom import BITS_PER_KEY, Bloom, build_bloom
from tripflow.llm.storage import read, stored

# Rules of the production filter: host and path, and what befalls them.
RULES_SQL = """
SELECT * FROM VALUES
  ('net/', 'block'), ('example.net/en/', 'allow'), ('example.com/de/', 'block'), ('org/fr/', 'allow')
AS rules(rule, verdict)
"""
DEFAULT_VERDICT = "allow"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def build_cascade(listed: DataFrame, universe: DataFrame, bits_per_key: int = BITS_PER_KEY) -> list[Bloom]:
    """Levels that tell the ``listed`` keys from all others in ``universe``.

    Both have one string column ``key``; nulls and repeats are ignored. With
    nothing listed there are no levels, and nothing is found. A level takes
    about ``bits_per_key`` bits per key.
    """
    inside = stored(listed.where("key is not null").distinct(), "cascade")
    outside = universe.where("key is not null").distinct().join(inside, "key", "left_anti")
    levels: list[Bloom] = []
    while count := inside.count():
        levels.append(build_bloom(inside, max(64, bits_per_key * count), len(levels)))
        inside, outside = stored(outside.where(levels[-1].has(F.col("key"))), "cascade"), inside
    return levels


def is_listed(key: Column, levels: list[Bloom]) -> Column:
    """Exact membership of a key of the universe: it is listed when an odd
    number of levels in a row let it through."""
    found = F.lit(len(levels) % 2 == 1)
    for passed in reversed(range(len(levels))):
        found = F.when(levels[passed].has(key), found).otherwise(passed % 2 == 1)
    return found


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty if it is
    null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, CAPITALS, SMALL), path


def rule_keys(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Every rule that could fit an address: each domain above its host, of up
    to ``labels`` names, with each folder above its path, up to ``depth``."""
    names = F.split(host, r"\.")
    folders = F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))
    up_to = lambda count, most: F.when(count > 0, F.sequence(F.lit(1), F.least(count, F.lit(most)))).otherwise(F.array().cast("array<int>"))
    domains = F.transform(up_to(F.size(names), labels), lambda k: F.array_join(F.slice(names, -k, k), "."))
    tops = F.transform(up_to(folders, depth), lambda k: F.concat(F.array_join(F.slice(F.split(path, "/"), F.lit(1), k), "/"), F.lit("/")))
    return F.flatten(F.transform(domains, lambda domain: F.transform(tops, lambda top: F.concat(domain, top))))


def judge_pages(pages: DataFrame, rules: DataFrame, bits_per_key: int = BITS_PER_KEY) -> DataFrame:
    """Give every page the verdict of the longest rule that fits its address.

    ``rules`` has ``rule`` (a host and a path that ends in a slash, such as
    ``example.net/en/``) and ``verdict`` (``allow`` or ``block``; a rule with
    both blocks). A rule fits its host and all subdomains where the path
    starts with the rule's; of equally long rules the last by code point
    wins. Pages that no rule fits, null addresses included, are allowed.
    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``; other
    columns are ignored and repeated rows stay.
    """
    path_of = F.regexp_extract("rule", "/.*", 0)
    shape = rules.agg(
        F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))).alias("labels"),
        F.max(F.length(path_of) - F.length(F.replace(path_of, F.lit("/"), F.lit("")))).alias("depth"),
    ).first()
    host, path = address_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    keys = rule_keys(F.col("host"), F.col("path"), shape["labels"] or 1, shape["depth"] or 1)
    universe = parts.select(F.explode(keys).alias("key")).distinct()
    listed = rules.select(F.col("rule").alias("key"))
    blocked = rules.where("verdict = 'block'").select(F.col("rule").alias("key"))
    any_rule = build_cascade(listed, universe, bits_per_key)
    block_rule = build_cascade(blocked, listed, bits_per_key)
    fits = F.transform(F.filter(keys, lambda key: is_listed(key, any_rule)), lambda key: F.struct(F.length(key).alias("size"), key.alias("rule")))
    judged = parts.withColumn("rule", F.array_max(fits)["rule"])
    verdict = F.when(F.col("rule").isNull(), DEFAULT_VERDICT).when(is_listed(F.col("rule"), block_rule), "block").otherwise("allow")
    return judged.withColumn("verdict", verdict)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the production rules on every page."""
    return judge_pages(read(spark, folder, "pages"), spark.sql(RULES_SQL))
