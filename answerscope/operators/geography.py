"""Countries, regions and markets.

The region map lists countries (and aliases such as 'USA') under region
labels. Countries are matched on a trimmed, case-folded key; an unmapped,
non-blank country stops the job rather than publishing a row without region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerscope.functions.joins import bounded_broadcast
from answerscope.functions.text import fold, fold_key, strip


def region_pairs(region_map: DataFrame) -> DataFrame:
    """(country_key, region) for every non-empty listed country."""
    return (
        region_map.select("region", F.explode("countries").alias("country"))
        .select(fold_key("country").alias("country_key"), "region")
        .where(F.col("country_key").isNotNull() & (F.col("country_key") != ""))
    )


def region_lookup(region_map: DataFrame) -> DataFrame:
    """One region per country key.

    A key listed under two regions is reported by :func:`region_audit`; here
    the first label by code point is used so a lookup never multiplies rows.
    """
    return region_pairs(region_map).groupBy("country_key").agg(F.min("region").alias("_region"))


def _unmapped_error(country: Column) -> Column:
    return F.raise_error(F.concat(F.lit("country has no region: '"), country, F.lit("'")))


def with_region(df: DataFrame, region_map: DataFrame, country_col: str = "country",
                out_col: str = "region") -> DataFrame:
    """Add the region of ``country_col``.

    Blank countries get NULL; a non-blank country that no region lists raises
    inside the region expression, so the check cannot be pruned away.
    """
    lookup = bounded_broadcast(region_lookup(region_map))
    keyed = df.withColumn("_country_key", fold_key(country_col))
    joined = keyed.join(lookup, F.col("_country_key") == F.col("country_key"), "left")
    region = (
        F.when(F.col("_country_key").isNull() | (F.col("_country_key") == ""), F.lit(None).cast("string"))
        .when(F.col("_region").isNull(), _unmapped_error(F.col(country_col)))
        .otherwise(F.col("_region"))
    )
    return joined.withColumn(out_col, region).drop("_country_key", "country_key", "_region")


def assign_regions(answers_rows: DataFrame, region_map: DataFrame) -> DataFrame:
    """Region of every distinct non-blank trimmed country seen in the rows."""
    countries = (
        answers_rows.select(strip("country").alias("country"))
        .where(F.col("country").isNotNull() & (F.col("country") != ""))
        .distinct()
    )
    return with_region(countries, region_map).select("country", "region")


def region_labels(region_map: DataFrame) -> DataFrame:
    """Known region labels keyed by their case fold, in map spelling."""
    return (
        region_map.select(fold_key("region").alias("label_key"), F.col("region").alias("_label"))
        .groupBy("label_key").agg(F.min("_label").alias("_label"))
    )


def upgrade_geography(rows: DataFrame, region_map: DataFrame) -> DataFrame:
    """Repair stored country and region, including legacy rows.

    Legacy rows held the country in ``region``. With c = trimmed country and
    r = trimmed region: a non-empty c is kept, with r in map spelling when r
    is a known label and the region of c otherwise; an empty c with an empty
    or known r leaves both NULL; an empty c with any other r moves r into the
    country and looks its region up.
    """
    labels = bounded_broadcast(region_labels(region_map))
    c = strip("country")
    r = strip("region")
    staged = (
        rows.withColumn("_c", c).withColumn("_r", r)
        .withColumn("_r_key", fold(F.col("_r")))
    )
    staged = staged.join(labels, F.col("_r_key") == F.col("label_key"), "left")
    c_present = F.col("_c").isNotNull() & (F.col("_c") != "")
    r_empty = F.col("_r").isNull() | (F.col("_r") == "")
    r_known = F.col("_label").isNotNull()
    staged = staged.withColumn(
        "_geo_country",
        F.when(c_present, F.col("_c")).when(r_empty | r_known, F.lit(None).cast("string")).otherwise(F.col("_r")),
    )
    staged = with_region(staged, region_map, "_geo_country", "_geo_region")
    region = F.when(c_present & r_known, F.col("_label")).otherwise(F.col("_geo_region"))
    return (
        staged.withColumn("country", F.col("_geo_country"))
        .withColumn("region", F.when(region != "", region))
        .drop("_c", "_r", "_r_key", "label_key", "_label", "_geo_country", "_geo_region")
        .select(*rows.columns)
    )


def market_countries(markets: DataFrame) -> DataFrame:
    """(market, country) for each configured country, exact spelling."""
    return markets.select("market", F.explode("countries").alias("country")).distinct()


def market_slice(rows: DataFrame, markets: DataFrame, region_map: DataFrame) -> DataFrame:
    """Tag stored rows with the market whose country list holds their
    upgraded country exactly; rows of no market are left out."""
    upgraded = upgrade_geography(rows, region_map)
    countries = bounded_broadcast(market_countries(markets))
    return upgraded.join(countries, "country", "inner").select("market", *rows.columns)


def region_audit(region_map: DataFrame, markets: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Region-map problems, one row each.

    'conflict': a country key listed under two or more regions (regions
    sorted and pipe-joined). 'unmapped': a non-blank country key of a source
    table that no region lists; ``sources`` maps a table name to a one-column
    DataFrame of country names.
    """
    pairs = region_pairs(region_map)
    conflicts = (
        pairs.groupBy("country_key")
        .agg(F.array_sort(F.collect_set("region")).alias("_regions"))
        .where(F.size("_regions") > 1)
        .select(
            "country_key",
            F.lit("conflict").alias("issue"),
            F.lit("region_map").alias("source"),
            F.array_join("_regions", "|").alias("regions"),
        )
    )
    known = pairs.select("country_key").distinct()
    seen = None
    all_sources = {"markets": markets.select(F.explode("countries").alias("country")), **sources}
    for name, frame in all_sources.items():
        keys = frame.select(fold_key(frame.columns[0]).alias("country_key")).where(
            F.col("country_key").isNotNull() & (F.col("country_key") != "")
        ).distinct().withColumn("source", F.lit(name))
        seen = keys if seen is None else seen.unionByName(keys)
    unmapped = (
        seen.join(bounded_broadcast(known), "country_key", "left_anti")
        .select("country_key", F.lit("unmapped").alias("issue"), "source",
                F.lit(None).cast("string").alias("regions"))
    )
    return conflicts.unionByName(unmapped)
