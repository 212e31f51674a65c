"""What goes with an answer naming our brand, all else equal."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.functions.text import blank_to_null
from answerscope.operators.citations import explode_citations, with_hosts, with_registrable_domain
from answerscope.operators.competition import with_competitors
from answerscope.session import staged

RESULT = "market string, kind string, value string, answers long, owned_answers long, odds_ratio double"


def answer_factors(answers: DataFrame, markets: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """Per answer: market, ``owned`` (1.0 if it names our brand) and ``factors``,
    the domains it cites, its platform, topic and country, each once."""
    named = with_competitors(answers, markets).withColumn("owned", F.col("owned_at").isNotNull().cast("double"))
    own = F.array(*[F.struct(F.lit(kind).alias("kind"), blank_to_null(kind).alias("value"))
                    for kind in ("platform", "topic", "country")])
    traits = named.select("answer_id", "market", "owned", own.alias("factors"))
    cited = with_registrable_domain(with_hosts(explode_citations(named, keep=["owned"])), suffix_rules, "hostname")
    domain = F.struct(F.lit("domain").alias("kind"), F.col("domain").alias("value"))
    domains = cited.select("answer_id", "market", "owned", F.array(domain).alias("factors"))
    every = F.array_distinct(F.flatten(F.collect_list("factors")))
    return traits.unionByName(domains).groupBy("market", "answer_id", "owned").agg(
        F.filter(every, lambda f: f["value"].isNotNull()).alias("factors"))


def mention_drivers(answers: DataFrame, markets: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """Odds ratio of naming our brand for every cited domain, platform, topic and
    country, per market.

    Each market gets a logistic regression with an intercept over all its answers.
    It minimises the summed log loss plus half the sum of the squared weights,
    so rare factors stay near 1. A market whose answers all name us, or never do,
    has no rows. The driver holds one weight per distinct factor of a market,
    never answers. ``answers`` is the whole answer scan.
    """
    rows = staged(answer_factors(answers, markets, suffix_rules), "answer-factors")
    counts = rows.select("market", "owned", F.explode("factors").alias("f")).groupBy("market", "f.kind", "f.value").agg(
        F.count(F.lit(1)).alias("answers"), F.sum("owned").cast("long").alias("owned_answers"))
    sizes = rows.groupBy("market").agg(F.count(F.lit(1)).alias("n"), F.sum("owned").alias("owned")).where("owned > 0 and owned < n")
    fitted = [_weights(rows.where(F.col("market") == r["market"]), r["market"], r["n"]) for r in sizes.orderBy("market").collect()]
    if not fitted:
        return answers.sparkSession.createDataFrame([], RESULT)
    weights = staged(reduce(DataFrame.unionByName, fitted), "driver-weights")
    return counts.join(weights, ["market", "kind", "value"]).select(
        "market", "kind", "value", "answers", "owned_answers", F.exp("weight").alias("odds_ratio"))


def _weights(rows: DataFrame, market: str, n: int) -> DataFrame:
    """The market's factors with their weights: market, kind, value, weight."""
    spark = rows.sparkSession
    texts = rows.select("owned", F.transform("factors", lambda f: F.concat_ws(":", f["kind"], f["value"])).alias("words"))
    distinct = texts.select(F.explode("words").alias("w")).distinct().count()
    if not distinct:
        return spark.createDataFrame([], "market string, kind string, value string, weight double")
    terms = CountVectorizer(inputCol="words", outputCol="features", binary=True, vocabSize=distinct).fit(texts)
    # Spark averages the log loss over the rows, so the penalty is divided by their number too.
    model = LogisticRegression(labelCol="owned", regParam=1 / n, standardization=False, maxIter=1000, tol=1e-10).fit(
        terms.transform(texts).select("owned", "features"))
    found = zip(terms.vocabulary, model.coefficients.toArray().tolist())
    return spark.createDataFrame([(market, *term.split(":", 1), weight) for term, weight in found],
                                 "market string, kind string, value string, weight double")
