"""Reports that tell a real change in the answers from noise: missing
deliveries, answers that vary by chance, and sources that come and go.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerscope.functions.text import blank_to_null
from answerscope.operators.competition import with_competitors

# Days before a day that say how many answers to expect on it.
USUAL_DAYS = 7


def delivery_gap_audit(answers: DataFrame, end: dt.date) -> DataFrame:
    """Answers of each market and platform on every day from its first one
    through ``end``, and whether they are fewer than half of the usual number.

    The usual number is the mean of the seven days before; the first seven days
    have none. ``answers`` holds market, platform and date, once per answer.
    """
    group = ["market", "platform"]
    daily = answers.groupBy("market", blank_to_null("platform").alias("platform"), "date").agg(F.count(F.lit(1)).alias("answers"))
    every_day = F.explode(F.sequence(F.min("date"), F.lit(end))).alias("date")
    empty = daily.groupBy(*group).agg(every_day).withColumn("answers", F.lit(0).cast("long"))
    days = daily.unionByName(empty).groupBy(*group, "date").agg(F.sum("answers").alias("answers"))
    by_day = Window.partitionBy(*group).orderBy("date")
    before = F.sum("answers").over(by_day.rowsBetween(-USUAL_DAYS, -1))
    usual = days.withColumn("_before", F.when(F.row_number().over(by_day) > USUAL_DAYS, before))
    return usual.select(
        *group, "date", "answers", (F.col("_before") / USUAL_DAYS).alias("expected"),
        F.coalesce(F.col("answers") * 2 * USUAL_DAYS < F.col("_before"), F.lit(False)).alias("gap"))


def answer_stability(answers: DataFrame, markets: DataFrame) -> DataFrame:
    """How alike the brands of consecutive answers to one prompt are, per
    market, platform and prompt.

    Answers of one country, in order of date and id, are compared each with the
    one before. Pairs that name no brand at all are left out. ``answers`` holds
    answer_id, market, date, platform, prompt, country and mentions.

    Pairs are formed within a month first. Only the first and last answers of the
    months then meet, so no task sorts the whole history of a busy prompt.
    """
    series = ["market", "platform", "prompt", "country"]
    named = with_competitors(answers.withColumns({c: blank_to_null(c) for c in series[1:]}), markets).select(
        *series, "date", "answer_id", F.struct("names", F.col("owned_at").isNotNull().alias("owned")).alias("now"))
    month = Window.partitionBy(*series, F.trunc("date", "month")).orderBy("date", "answer_id")
    inside = named.withColumns({"before": F.lag("now").over(month), "_last": F.lead("answer_id").over(month).isNull()})
    edges = inside.where(F.col("before").isNull() | F.col("_last")).withColumn(
        "_earlier", F.lag("now").over(Window.partitionBy(*series).orderBy("date", "answer_id")))
    across = edges.where("before is null").withColumn("before", F.col("_earlier")).drop("_earlier")
    pairs = inside.where("before is not null").unionByName(across.where("before is not null"))
    either = F.size(F.array_union("now.names", "before.names"))
    return pairs.where(either > 0).groupBy("market", "platform", "prompt").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.size(F.array_intersect("now.names", "before.names")) / either).alias("mean_overlap"),
        F.count_if(F.col("now.owned") != F.col("before.owned")).alias("owned_flips"))


def source_turnover(cited: DataFrame, last_month: dt.date) -> DataFrame:
    """Domains that each market's platforms cite in a month, and how many of them
    are new, kept or gone since the month before.

    ``cited`` holds market, platform, date and domain, one row per citation.
    Months run through ``last_month``. A domain that returns after a month's
    absence is new again.
    """
    group = ["market", "platform", "month"]
    seen = cited.select("market", blank_to_null("platform").alias("platform"), F.trunc("date", "month").alias("month"), "domain").distinct()
    # Each domain counts for its month and, as one cited before, for the next.
    roles = F.explode(F.array(F.struct(F.col("month").alias("month"), F.lit(True).alias("now")),
                              F.struct(F.add_months("month", 1).alias("month"), F.lit(False).alias("now"))))
    entries = seen.select("market", "platform", "domain", roles.alias("_r")).select("market", "platform", "domain", "_r.*")
    domains = entries.where(F.col("month") <= F.lit(last_month)).groupBy(*group, "domain").agg(
        F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"))
    # Citations without a domain are left out here: a filter would move down into the scan and parse each host twice.
    known = F.col("domain").isNotNull()
    now, before = known & F.col("now"), known & F.col("before")
    counts = domains.groupBy(*group).agg(
        F.count_if(now).alias("domains"), F.count_if(now & before).alias("kept"),
        F.count_if(now & ~before).alias("added"), F.count_if(~now & before).alias("dropped"),
    ).where("domains + dropped > 0")
    return counts.withColumn("kept_share", F.col("kept") / F.nullif(F.col("kept") + F.col("dropped"), F.lit(0)))
