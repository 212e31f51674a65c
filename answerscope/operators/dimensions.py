"""The prompt snapshot and the five shared slicer dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.functions.text import pipe_join, ref_names, strip

DIMENSIONS = ("date", "topic", "platform", "country", "region")
PROMPT_COLUMNS = ["prompt", "topic", "tags", "regions", "platforms"]


def flatten_prompts(prompts: DataFrame) -> DataFrame:
    """Prompt rows with names unwrapped and lists pipe-joined (names that
    are NULL or empty dropped, order kept, NULL when none remain)."""
    return prompts.select(
        "market", "status", "analysis_type", "prompt",
        F.col("topic.name").alias("topic"),
        pipe_join(ref_names("tags")).alias("tags"),
        pipe_join(ref_names("regions")).alias("regions"),
        pipe_join(ref_names("platforms")).alias("platforms"),
    )


def prompt_snapshot(prompts: DataFrame, markets: DataFrame) -> DataFrame:
    """Each market's active visibility prompts, or its disabled ones when it
    has none; one row per input row. A market without prompts stops the job."""
    flat = flatten_prompts(prompts).where(F.col("analysis_type") == "visibility")
    flat = flat.where(F.col("status").isin("active", "disabled"))
    has_active = flat.groupBy("market").agg(F.bool_or(F.col("status") == "active").alias("_has_active"))
    chosen = flat.join(F.broadcast(has_active), "market").where(
        F.col("status") == F.when(F.col("_has_active"), F.lit("active")).otherwise(F.lit("disabled"))
    )
    counts = chosen.groupBy("market").agg(F.count(F.lit(1)).alias("_n"))
    check = markets.select("market").join(counts, "market", "left").select(
        "market",
        F.when(F.col("_n").isNull(), F.raise_error(F.concat(F.lit("no prompts for market "), F.col("market"))))
        .otherwise(F.lit(True)).alias("_ok"),
    )
    chosen = chosen.join(F.broadcast(check.where("_ok")), "market", "left_semi")
    return chosen.select("market", *PROMPT_COLUMNS)


def slicer_dimensions(citations: DataFrame | None, scores: DataFrame | None) -> DataFrame:
    """Distinct trimmed non-blank values of date, topic, platform, country and
    region across both facts, one (dimension, value) row each. Dates are
    ISO text. A missing fact is skipped. One unpivot and one distinct cover
    all five dimensions."""
    parts = []
    if citations is not None:
        parts.append(citations.select(
            F.substring(F.col("date").cast("string"), 1, 10).alias("date"),
            *[F.col(c).cast("string").alias(c) for c in DIMENSIONS[1:]],
        ))
    if scores is not None:
        parts.append(scores.select(
            F.date_format("date", "yyyy-MM-dd").alias("date"),
            *[F.col(c).cast("string").alias(c) for c in DIMENSIONS[1:]],
        ))
    if not parts:
        raise ValueError("no fact to build dimensions from")
    facts = parts[0]
    for p in parts[1:]:
        facts = facts.unionByName(p)
    long = facts.unpivot([], list(DIMENSIONS), "dimension", "value")
    return (
        long.select("dimension", strip("value").alias("value"))
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
        .distinct()
    )
