"""Prepare a folder of documents for training: filter, de-duplicate, mix and shard.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
it as Parquet and gives the table to the next stage. The folder also holds the
tables ``labels`` (toxicity labels to learn from) and ``benchmark``.

Documents need ``doc_id``, ``text`` and ``source``, any of them null in any row, and
keep all their columns as they are, whatever their names. Null and empty texts are
neither toxic nor leaks, but copies of each other. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.decontamination import drop_leaks
from answerscope.llm.mixing import mix_sources
from answerscope.llm.sharding import assign_shards, even_tree
from answerscope.llm.simhash import drop_near_duplicates
from answerscope.llm.toxicity import document_scorer, score_toxicity
from answerscope.session import staged

PLACE = ["size", "text_crc32", "law", "shard", "slot", "grown_shard"]

def set_aside(docs: DataFrame, results: list[str]) -> DataFrame:
    """Rename the documents' own columns that an operator's results would replace."""
    return docs.withColumnsRenamed({c: f"__own_{c}" for c in results if c in docs.columns})


def restored(rows: DataFrame, docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` in ``rows``, those set aside under their own names."""
    return [F.col(f"`__own_{c}`").alias(c) if f"__own_{c}" in rows.columns else F.col(f"`{c}`") for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity scorer accepts."""
    scored = score_toxicity(set_aside(docs, ["score", "predicted"]), document_scorer(spark, folder))
    return scored.where(F.col("predicted") == 0).select(restored(scored, docs))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in an order that follows the sources' target weights."""
    mixed = mix_sources(set_aside(docs, ["block", "slot", "position"]))
    return mixed.orderBy("position").select(restored(mixed, docs))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their place: ``PLACE``, with an underscore behind names that documents already have.

    A shard keeps the order of the files that the documents are read from, which is
    that of the mix.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    read = docs.withColumn("__read", F.shiftleft(part, 32) + F.col("_metadata.row_index"))
    placed = assign_shards(set_aside(read, PLACE), even_tree(), position_col="__read")
    return placed.select(*restored(placed, docs), *(F.col(c).alias(f"{c}_" if c in docs.columns else c) for c in PLACE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
