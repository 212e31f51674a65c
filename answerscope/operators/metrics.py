"""Brand metrics computed from the answers themselves.

Within a group of answers: visibility = answers mentioning the brand / all
answers; share of voice = that count / its sum over the group's brands;
average position = mean 1-based index of the brand's first entry in the
answer's mentions. Window values are recomputed from counts, never averaged
from daily ratios.

Each answer contributes its distinct brands with their first positions
(array functions, no shuffle) plus one marker row that counts the answer
itself, so a single partial-then-final aggregate yields both the per-brand
counts and the group denominators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerscope.functions.text import blank_to_null, is_blank


def _brand_items():
    """Array of (brand, position) structs for an answer's distinct brands,
    preceded by a marker entry with a NULL brand."""
    brands = F.array_distinct(F.filter(F.coalesce(F.col("mentions"), F.array().cast("array<string>")),
                                       lambda m: ~is_blank(m)))
    items = F.transform(
        brands,
        lambda b: F.struct(b.alias("asset"), F.array_position(F.col("mentions"), b).cast("double").alias("position")),
    )
    marker = F.array(F.struct(F.lit(None).cast("string").alias("asset"),
                              F.lit(None).cast("double").alias("position")))
    return F.concat(marker, items)


def brand_metrics(scanned: DataFrame, group_cols: list[str]) -> DataFrame:
    """Mentions, answers and the three metrics per group and brand.

    ``scanned`` holds the answers with ``answer_id``, ``mentions`` and the
    group columns already normalised; NULL group values form their own
    group. Repeated deliveries of an answer may still be present: copies
    are identical, so removing repeated (answer, brand) items after the
    explode counts each answer once while hashing only narrow rows.
    """
    items = scanned.select("answer_id", *group_cols, F.explode(_brand_items()).alias("_item")).select(
        "answer_id", *group_cols, "_item.asset", "_item.position"
    ).distinct()
    counts = items.groupBy(*group_cols, "asset").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.avg("position").alias("average_position"),
    )
    group = Window.partitionBy(*group_cols)
    answers = F.max(F.when(F.col("asset").isNull(), F.col("mentions"))).over(group)
    total = F.sum(F.when(F.col("asset").isNotNull(), F.col("mentions"))).over(group)
    out = (
        counts.withColumn("answers", answers)
        .withColumn("_total", total)
        .where(F.col("asset").isNotNull())
        .select(
            *group_cols,
            "asset",
            "mentions",
            "answers",
            (F.col("mentions") / F.col("answers")).alias("visibility"),
            (F.col("mentions") / F.col("_total")).alias("share_of_voice"),
            "average_position",
        )
    )
    return out


def daily_brand_metrics(scanned: DataFrame) -> DataFrame:
    """Metrics per daily slice (market, date, country, topic, platform), each
    part trimmed with blanks as NULL; brands exact, case counts."""
    slices = scanned.select(
        "answer_id",
        "market",
        "date",
        blank_to_null("country").alias("country"),
        blank_to_null("topic").alias("topic"),
        blank_to_null("platform").alias("platform"),
        "mentions",
    )
    return brand_metrics(slices, ["market", "date", "country", "topic", "platform"])


def lookback_brand_metrics(scanned: DataFrame) -> DataFrame:
    """Metrics per market and trimmed topic over the whole scanned window."""
    groups = scanned.select("answer_id", "market", blank_to_null("topic").alias("topic"), "mentions")
    return brand_metrics(groups, ["market", "topic"])


def alias_visibility(scanned: DataFrame, pending: DataFrame) -> DataFrame:
    """Visibility of each pending (market, alias) over the scanned answers:
    answers whose mentions hold the alias exactly / all answers; 0 when the
    alias is never mentioned or the market has no answers."""
    per_market = pending.groupBy("market").agg(F.collect_set("alias").alias("_aliases"))
    hits = (
        scanned.select("answer_id", "market", "mentions")
        .join(F.broadcast(per_market), "market")
        .select(
            "answer_id",
            "market",
            F.explode(
                F.transform(
                    "_aliases",
                    lambda a: F.struct(a.alias("alias"),
                                       F.coalesce(F.array_contains("mentions", a), F.lit(False)).alias("hit")),
                )
            ).alias("_h"),
        )
        .select("answer_id", "market", F.col("_h.alias").alias("alias"), F.col("_h.hit").alias("hit"))
        .distinct()
        .groupBy("market", "alias")
        .agg(F.count(F.lit(1)).alias("_answers"), F.count_if(F.col("hit")).alias("_hits"))
    )
    return (
        pending.join(hits, ["market", "alias"], "left")
        .select(
            "market",
            "alias",
            F.coalesce(F.col("_hits") / F.col("_answers"), F.lit(0.0)).alias("visibility"),
        )
    )
