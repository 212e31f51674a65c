"""Reports over the citation fact: which sources and creators assistants cite,
also beside the score fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerscope.functions.joins import bounded_broadcast
from answerscope.functions.text import blank_to_null, fold_key, strip
from answerscope.functions.urls import host_key, site_of
from answerscope.operators.citations import OWNED
from answerscope.operators.competition import with_competitors


def domain_leaderboard(citations: DataFrame, top_n: int = 20) -> DataFrame:
    """Most cited registrable domains per market, topic and month.

    citations: rows of the citation fact (market, date, topic, domain,
    category). Each domain gets its citation count, the number of those
    labelled Owned, and its share of the group's citations; the ``top_n``
    domains by count (ties by domain) are ranked 1.. per group. Rows without
    a domain are counted in the group total but not ranked.
    """
    rows = citations.select("market", "topic", F.trunc("date", "month").alias("month"), "domain",
                            (F.col("category") == OWNED).alias("_owned"))
    counts = rows.groupBy("market", "topic", "month", "domain").agg(
        F.count(F.lit(1)).alias("citations"),
        F.count_if(F.coalesce("_owned", F.lit(False))).alias("owned_citations"),
    )
    group = Window.partitionBy("market", "topic", "month")
    ranked = (
        counts.withColumn("_total", F.sum("citations").over(group))
        .where(F.col("domain").isNotNull())
        .withColumn("rank", F.row_number().over(group.orderBy(F.col("citations").desc(), F.col("domain").asc())))
        .where(F.col("rank") <= top_n)
    )
    return ranked.select(
        "market", "topic", "month", F.col("rank").cast("int"), "domain", "citations", "owned_citations",
        (F.col("citations") / F.col("_total")).alias("share"),
    )


def owned_citation_share(citations: DataFrame) -> DataFrame:
    """Daily share of each market's citations labelled Owned, by platform."""
    return citations.groupBy("market", "date", "platform").agg(
        F.count(F.lit(1)).alias("citations"),
        F.count_if(F.col("category") == OWNED).alias("owned_citations"),
    ).withColumn("owned_share", F.col("owned_citations") / F.col("citations"))


def cited_creators(citations: DataFrame, answers: DataFrame, markets: DataFrame) -> DataFrame:
    """Subreddits, YouTube channels and Instagram accounts that answers cite, and
    how many of these answers name our brand.

    citations: rows of the citation fact with their answer_id; answers: answer_id,
    market and mentions. Authors such as ``r/name`` and ``@name`` compare in lower
    case, channel ids and names as they are.
    """
    name = strip("author")
    creator = F.when(name.startswith("r/") | name.startswith("@"), F.lower(name)).otherwise(name)
    rows = citations.select("market", "answer_id", "date", site_of(host_key("hostname", "url")).alias("site"), creator.alias("author"))
    per_answer = rows.where((F.col("site") != "other") & (F.col("author") != "")).groupBy("market", "site", "author", "answer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("date").alias("_first"), F.max("date").alias("_last"))
    ours = with_competitors(answers, markets).where("owned_at is not null").select("market", "answer_id", F.lit(1).alias("_owned"))
    counts = per_answer.join(ours, ["market", "answer_id"], "left").groupBy("market", "site", "author").agg(
        F.sum("_n").alias("citations"), F.count(F.lit(1)).alias("answers"), F.count("_owned").alias("owned_answers"),
        F.min("_first").alias("first_date"), F.max("_last").alias("last_date"))
    return counts.select("market", "site", "author", "citations", "answers", "owned_answers",
                         (F.col("owned_answers") / F.col("answers")).alias("owned_share"), "first_date", "last_date")


def monthly_scorecard(scores: DataFrame, citations: DataFrame, markets: DataFrame) -> DataFrame:
    """Our visibility and rank beside our share of the citations, per market,
    region, topic and month of either fact.

    scores: rows of the score fact. An asset's visibility is its mean over the
    month's rows; our rank counts the assets with a higher one, aliases of ours
    among them. Values equal to nine decimals share a rank.
    """
    group = ["market", "region", "topic", "month"]
    keys = ["market", "region", blank_to_null("topic").alias("topic"), F.trunc("date", "month").alias("month")]
    ours = bounded_broadcast(markets.select("market", fold_key("owned_asset").alias("_ours")))
    assets = scores.groupBy(*keys, fold_key("asset").alias("_asset")).agg(F.avg("visibility").alias("visibility"))
    ranks = F.rank().over(Window.partitionBy(*group).orderBy(F.round("visibility", 9).desc_nulls_last()))
    own = assets.withColumn("_rank", ranks).join(ours, "market").withColumn(
        "_own", (F.col("_asset") == F.col("_ours")) & F.col("visibility").isNotNull())
    scored = own.select(*group, F.when(F.col("_own"), F.col("visibility")).alias("visibility"),
                        F.when(F.col("_own"), F.col("_rank")).cast("long").alias("visibility_rank"),
                        F.lit(0).cast("long").alias("citations"), F.lit(0).cast("long").alias("owned_citations"))
    cited = citations.groupBy(*keys).agg(
        F.lit(None).cast("double").alias("visibility"), F.lit(None).cast("long").alias("visibility_rank"),
        F.count(F.lit(1)).alias("citations"), F.count_if(F.col("category") == OWNED).alias("owned_citations"))
    both = scored.unionByName(cited).groupBy(*group).agg(
        *[F.max(c).alias(c) for c in ("visibility", "visibility_rank", "citations", "owned_citations")])
    return both.withColumn("owned_share", F.col("owned_citations") / F.nullif("citations", F.lit(0)))
