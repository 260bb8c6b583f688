"""Prepare a document corpus for training a language model.

Each stage takes the documents that the one before it kept and writes what it
keeps, so a stage can be repeated alone:

1. quality: drop documents that the quality classifier rejects;
2. near_duplicates: keep one document of each near-duplicate family;
3. decontamination: drop documents that hold a passage of a benchmark item;
4. personal_data: replace personal data in the texts by its kind;
5. packing: pack the tokenised texts into training sequences.

All stages but the last return the columns of ``documents``. Null and empty
texts pass through to the end, as do rows without an id; rows that share an id
stay or go together; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import decontamination, near_duplicates, packing, personal_data, quality
from eddy.llm.storage import stored
from eddy.sources.tables import load

QUALITY_THRESHOLD = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = quality.quality_model(docs, load(spark, sf_dir, "labels", "doc_id", "quality"))
    scored = quality.with_scores(docs, model, "_score")
    return scored.where(F.col("_score") >= QUALITY_THRESHOLD).select(docs.columns)


def keep_one_per_family(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    families = near_duplicates.near_duplicates(docs)
    copies = families.where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    leaks = decontamination.find_items(docs, load(spark, sf_dir, "benchmark", "item_id", "text"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    clean = personal_data.redact(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.length("text").cast(kind))
    return clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, packing.default_ranks())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_family),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
