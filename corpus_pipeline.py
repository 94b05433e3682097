"""Prepare a text corpus for training: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that the next one
works on. ``data_dir`` holds the tables ``documents``, ``labels`` and ``benchmark``. A row
without an id cannot be told from others and passes every filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.llm.decontaminate import find_contamination
from tablescrub.llm.queries import draw_mixture
from tablescrub.llm.repeats import remove_repeats
from tablescrub.llm.simhash import near_duplicates
from tablescrub.llm.storage import Workspace
from tablescrub.llm.toxicity import fit_severity, rate_toxicity
from tablescrub.operators.keys import broadcast_if_small


def _without(spark: SparkSession, docs: DataFrame, rejected: DataFrame, purpose: str) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``rejected``."""
    ids = Workspace(spark, purpose).keep(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the severity model, learned from ``labels``, finds toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return _without(spark, docs, rate_toxicity(docs, fit_severity(docs, labels)).where("toxic"), "toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates(docs, shingle_words=3, max_distance=3)
    return _without(spark, docs, groups.where("component_id <> doc_id"), "near-duplicates")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 13 words that an earlier document holds; emptied documents stay as rows."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = remove_repeats(docs, width=13, carry=others)
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more stands in benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(spark, docs, find_contamination(docs, benchmark, span=13, one_in=20).where("contaminated"), "contaminated")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw the training mixture; ``epoch`` numbers the passes in which a document was drawn."""
    draws = Workspace(spark, "draws").keep(draw_mixture(docs).select("doc_id", "epoch").distinct(), "draws")
    return docs.join(broadcast_if_small(draws), "doc_id").select(*docs.columns, "epoch")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    data_dir = data_dir.rstrip("/")
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir), name)
    return docs
