"""Typing, stamping and migrating stored fact rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerscope.functions.joins import bounded_broadcast
from answerscope.functions.text import empty_to_null, fold_key, strict_iso_day, strip
from answerscope.operators.brands import owned_names
from answerscope.operators.geography import upgrade_geography, with_region
from answerscope.settings import REPORTING_ZONE
from answerscope.sources.tables import CITATION_TEXT_COLUMNS

REQUIRED_TEXT = ("topic", "platform")
# Values read as true in stored boolean cells; anything else is false.
TRUE_WORDS = ("true", "1", "yes")
# Columns of the stored score table in their order, with their types.
SCORE_TYPES = {
    "date": "date", "country": "string", "region": "string", "topic": "string", "platform": "string", "asset": "string",
    "is_owned": "boolean", "visibility": "double", "share_of_voice": "double", "average_position": "double",
    "positive_sentiment": "double",
}


def conform_stored_citations(stored: DataFrame) -> DataFrame:
    """Typed citation rows: the date parsed from its first ten characters (a
    malformed date stops the job), required text never NULL, other empty
    text NULL, every other value kept exactly."""
    cols = []
    for c in CITATION_TEXT_COLUMNS:
        if c == "date":
            cols.append(strict_iso_day("date").alias("date"))
        elif c in REQUIRED_TEXT:
            cols.append(F.coalesce(F.col(c), F.lit("")).alias(c))
        else:
            cols.append(empty_to_null(c).alias(c))
    return stored.select(*cols)


def conform_boolean(c: str | Column):
    """Stored text to boolean: true only for 'true', '1' or 'yes' in any case."""
    return F.coalesce(F.lower(strip(c)).isin(*TRUE_WORDS), F.lit(False))


def stamp_load_date(rows: DataFrame, load_ts: dt.datetime, column: str = "load_date",
                    zone: str = REPORTING_ZONE) -> DataFrame:
    """Reporting-zone wall time for every row's load stamp.

    A value ending in 'Z' or an offset is converted to the zone's wall time;
    a naive value is kept as that wall time; a blank one gets ``load_ts``.
    Date and time may be separated by a space or 'T'.
    """
    text = strip(column)
    zoned = text.rlike(r":\d{2}(\.\d+)? ?(Z|[+-]\d{2}(:?\d{2})?)$")
    wall = F.convert_timezone(None, F.lit(zone), F.try_to_timestamp(text).cast("timestamp_ntz"))
    naive = text.try_cast("timestamp_ntz")
    stamped = (
        F.when(F.col(column).isNull() | (text == ""), F.lit(load_ts.isoformat(sep=" ")).cast("timestamp_ntz"))
        .when(zoned, wall)
        .otherwise(naive)
    )
    return rows.withColumn(column, stamped)


def migrate_citation_history(old: DataFrame, region_map: DataFrame) -> DataFrame:
    """Bring a stored citation table of an older layout to the current one.

    Old layouts stored the country in ``region`` and lacked later columns:
    ``region`` moves to ``country`` when there is no country column, single
    rows that still hold it there are repaired, the region is looked up, missing columns are added as NULL, and columns are
    put in stored order.
    """
    df = old
    if "country" not in df.columns:
        df = df.withColumnRenamed("region", "country") if "region" in df.columns else df
    for c in CITATION_TEXT_COLUMNS + ["load_date"]:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return upgrade_geography(df.select(*CITATION_TEXT_COLUMNS, "load_date"), region_map)


def migrate_score_history(old: DataFrame, region_map: DataFrame, markets: DataFrame) -> DataFrame:
    """Bring a stored score table of an older layout to the current one.

    Without a ``country`` column, ``region`` held the country and is renamed.
    The region is then looked up ('' for a blank country; one that no region
    lists stops the job). Brands named like any market's own are marked owned,
    missing columns are added as NULL, and columns of no layout are kept in
    front. A migrated table stays as it is.
    """
    df = old if "country" in old.columns else old.withColumnRenamed("region", "country")
    for name, kind in SCORE_TYPES.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(kind))
    df = with_region(df.drop("region"), region_map).fillna("", ["region"])
    names = owned_names(markets).select(F.col("owned_key").alias("_key")).distinct().withColumn("_named", F.lit(True))
    df = df.withColumn("_key", fold_key("asset")).join(bounded_broadcast(names), "_key", "left")
    owned = conform_boolean(F.col("is_owned").cast("string")) | F.coalesce("_named", F.lit(False))
    kept = [c for c in old.columns if c not in SCORE_TYPES]
    return df.withColumn("is_owned", owned).select(*kept, *SCORE_TYPES)
