"""Turns raw documents into encoded training data.

``run`` applies the stages in order. Each takes what the one before it kept,
and what lies between two stages is written to the shared folder, so a run
never repeats an earlier stage after executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.language import UNDETERMINED, language, train_languages
from tripflow.llm.mixing import mix_by_weight
from tripflow.llm.near_text import near_copies
from tripflow.llm.quality import quality, train_quality
from tripflow.llm.segmentation import encode_documents
from tripflow.llm.storage import read, stored
from tripflow.llm.vocabulary import load_vocabulary

# Documents whose best language is less probable than this are rejected.
MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a recognised language; texts that are null or have
    no letter go."""
    models = train_languages(docs, load_vocabulary())
    judged = docs.select(F.struct("*").alias("doc"), language("text", models).alias("found"))
    return judged.where((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= MIN_LANGUAGE_SCORE)).select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and the trained trees."""
    forest = train_quality(docs, read(spark, sf_dir, "labels"))
    return docs.select(F.struct("*").alias("doc"), quality("text", forest).alias("found")).where("found.kept").select("doc.*")


def told_apart(docs: DataFrame) -> DataFrame:
    """Every document as ``doc`` with a ``key`` of its own.

    That is its identifier if all have one and none is repeated. Otherwise
    rows are numbered in order of identifier, null last, and written, so that
    they keep their numbers.
    """
    rows, identifiers = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    doc = F.struct("*").alias("doc")
    if rows == identifiers:
        return docs.select(F.col("doc_id").alias("key"), doc)
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    return stored(ordered.select(F.monotonically_increasing_id().alias("key"), doc), "numbered")


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least identifier of each group of near
    copies."""
    rows = told_apart(docs)
    first = near_copies(rows.select("key", "doc.text"), "key").where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return rows.join(first, "key", "left_semi").select("doc.*")


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their target sizes: documents left out of the mix go,
    and those taken twice appear twice."""
    mixed, _ = mix_by_weight(docs.select("doc_id", "text", "source", F.struct("*").alias("doc")), ["doc"])
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mixed documents."""
    return encode_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_per_group),
    ("source mix", weighted_sources),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
