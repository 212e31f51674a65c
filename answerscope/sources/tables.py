"""Landed input tables with explicit schemas.

Inputs are never schema-inferred: each read names its columns and types, so a
drifted file fails loudly and Catalyst can prune nested fields at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REF = T.StructType([T.StructField("name", T.StringType())])

DETAIL = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("citation_category", T.StringType()),
])

ANSWERS = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("analysis_type", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("model", REF),
    T.StructField("topic", REF),
    T.StructField("region", REF),
    T.StructField("prompt", REF),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("mentions", T.ArrayType(T.StringType())),
    T.StructField("citations", T.ArrayType(T.StringType())),
    T.StructField("citation_details", T.ArrayType(DETAIL)),
])

VISIBILITY_DAILY = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("region", REF),
    T.StructField("topic", REF),
    T.StructField("model", REF),
    T.StructField("asset", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("owned", T.BooleanType()),
    ])),
    T.StructField("visibility_score", T.DoubleType()),
    T.StructField("share_of_voice", T.DoubleType()),
    T.StructField("average_position", T.DoubleType()),
])

SENTIMENT_REPORTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("region", REF),
    T.StructField("model", REF),
    T.StructField("topic", REF),
    T.StructField("asset", T.StringType()),
    T.StructField("positive_sentiment", T.DoubleType()),
])

# Stored citation fact as exported: every cell is text.
CITATION_TEXT_COLUMNS = [
    "date", "topic", "platform", "category", "mentioned", "url", "hostname",
    "domain", "path", "author", "prompt", "tags", "country", "region",
]
STORED_CITATIONS = T.StructType(
    [T.StructField(c, T.StringType()) for c in CITATION_TEXT_COLUMNS + ["load_date"]]
)

AUTHOR_LOOKUPS = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PROMPTS = T.StructType([
    T.StructField("prompt", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("topic", REF),
    T.StructField("tags", T.ArrayType(REF)),
    T.StructField("regions", T.ArrayType(REF)),
    T.StructField("platforms", T.ArrayType(REF)),
    T.StructField("status", T.StringType()),
    T.StructField("analysis_type", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

TOPICS = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
])

BRAND_CATALOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_owned", T.BooleanType()),
])

MARKETS = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("owned_asset", T.StringType()),
    T.StructField("owned_aliases", T.ArrayType(T.StringType())),
    T.StructField("owned_citation_hosts", T.ArrayType(T.StringType())),
    T.StructField("owned_citation_contains", T.ArrayType(T.StringType())),
    T.StructField("countries", T.ArrayType(T.StringType())),
    T.StructField("start_date", T.StringType()),
])

REGION_MAP = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("countries", T.ArrayType(T.StringType())),
])

DOMAIN_OVERRIDES = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("line", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("category", T.StringType()),
])

SUFFIX_RULES = T.StructType([
    T.StructField("line", T.LongType()),
    T.StructField("rule", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "answers": ANSWERS,
    "visibility_daily": VISIBILITY_DAILY,
    "sentiment_reports": SENTIMENT_REPORTS,
    "stored_citations": STORED_CITATIONS,
    "author_lookups": AUTHOR_LOOKUPS,
    "prompts": PROMPTS,
    "topics": TOPICS,
    "brand_catalog": BRAND_CATALOG,
    "markets": MARKETS,
    "region_map": REGION_MAP,
    "domain_overrides": DOMAIN_OVERRIDES,
    "suffix_rules": SUFFIX_RULES,
}

# Settings that stay small however many answers land. They are read as one partition,
# so joins, rankings and checks among them need no shuffle.
SETTINGS_TABLES = {"topics", "brand_catalog", "markets", "region_map", "domain_overrides"}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table under ``root`` with its declared schema."""
    rows = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return rows.coalesce(1) if name in SETTINGS_TABLES else rows


class Landing:
    """Lazy accessor for the landed tables of one folder.

    ``landing.answers`` reads ``answers.parquet`` under the folder with its
    schema; each table is read once per accessor so plans share the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
