"""Publishing: sorted exports, warehouse replaces, the daily run and reloads."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from answerscope.functions.text import is_blank, iso_day, strip, strict_iso_day
from answerscope.operators.dimensions import DIMENSIONS, PROMPT_COLUMNS, prompt_snapshot, slicer_dimensions
from answerscope.operators.geography import upgrade_geography
from answerscope.operators.merges import merge_refresh, replace_country_slices, replace_prompt_slices
from answerscope.operators.refresh import refresh_watermark
from answerscope.operators.scores import SCORE_COLUMNS, collapse_repeated
from answerscope.operators.storage import conform_boolean, conform_stored_citations
from answerscope.plans.citations import OUTPUT_COLUMNS, citation_incremental_refresh, late_citations
from answerscope.plans.scores import build_cube, score_cube
from answerscope.session import staged
from answerscope.settings import RunSettings
from answerscope.sources.tables import CITATION_TEXT_COLUMNS, Landing
from answerscope.sources.warehouse import Warehouse, path_exists, read_csv, stamp_rows, write_csv

SCORES_TABLE = "fact_scores_summarized"
CITATIONS_TABLE = "fact_raw_citations"
PROMPTS_TABLE = "dim_prompt"
LATE_TABLE = "late_citations"

# Stored column order of every published table.
TABLE_COLUMNS: dict[str, list[str]] = {
    SCORES_TABLE: SCORE_COLUMNS + ["load_date"],
    CITATIONS_TABLE: CITATION_TEXT_COLUMNS + ["load_date"],
    PROMPTS_TABLE: PROMPT_COLUMNS + ["load_date"],
    LATE_TABLE: ["answer_id", "pos", *OUTPUT_COLUMNS, "load_date"],
    **{f"dim_{d}": [d, "load_date"] for d in DIMENSIONS},
}

# Columns that order each table's export.
EXPORT_ORDER = {
    SCORES_TABLE: ["date", "country", "topic", "platform", "asset"],
    PROMPTS_TABLE: ["topic", "prompt"],
    **{f"dim_{d}": [d] for d in DIMENSIONS},
}

_ID_BITS = 33


def export_order(text_cols: list[str]) -> list[Column]:
    """Date, then each text column with blanks first, then answer and position."""
    keys: list[Column] = [F.col("date").asc_nulls_first()]
    keys += [F.coalesce(F.col(c), F.lit("")).asc() for c in text_cols]
    keys += [F.col("answer_id").asc_nulls_first(), F.col("pos").asc_nulls_first()]
    return keys


def numbered_in_export_order(rows: DataFrame) -> DataFrame:
    """Citation rows numbered 1..n in export order."""
    return numbered_in_order(rows, export_order(["country", "region", "topic", "platform"]))


def numbered_in_order(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """Number rows 1..n in the order of ``keys`` without a single-partition window.

    Rows are range-partitioned and sorted on the export keys. Within a
    partition, ``monotonically_increasing_id`` is the partition index in its
    upper bits and the row's position below. The ids are written once as a
    staged table, so the per-partition counts (one row per partition, which
    give each partition's offset) and the rows they number come from the same
    evaluation; adaptive execution may partition two evaluations of a plan
    differently.
    """
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = ordered.withColumn("_id", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_id", _ID_BITS)).withColumn(
        "_local", F.col("_id").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    )
    kept = staged(ordered, "export-order")
    sizes = kept.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    numbered = kept.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + F.col("_local") + 1).alias("row_number"),
        *[c for c in rows.columns],
    )


def write_sorted_export(numbered: DataFrame, path: str) -> str:
    """Write the export as headered CSV parts in row-number order: a range
    partitioning on the row number makes part k hold the k-th range of rows,
    each part under the header."""
    cols = [c for c in numbered.columns if c != "row_number"]
    out = numbered.orderBy("row_number").select(*[F.col(c).cast("string").alias(c) for c in cols])
    return write_csv(out, path, cols)


def country_slice() -> Column:
    """Slice of a citation row in the stored fact; NULL without a country."""
    return F.when(strip("country") != "", strip("country"))


def publish_table(warehouse: Warehouse, name: str, rows: DataFrame, load_ts, csv_dir: str | None = None,
                  to_warehouse: bool = True, slices_only: bool = False) -> DataFrame:
    """Stamp rows once and write them to CSV, the warehouse or both.

    Unknown tables and columns out of stored order are rejected before any
    write. The stamped rows are staged as a new warehouse load and the table is
    read back, so CSV and warehouse get the same rows. The citation fact is
    stored by country; with ``slices_only`` just the countries of the rows are replaced.
    """
    if name not in TABLE_COLUMNS:
        raise ValueError(f"unknown table {name!r}")
    expected = [c for c in TABLE_COLUMNS[name] if c != "load_date"]
    if rows.columns != expected:
        raise ValueError(f"{name}: columns {rows.columns} are not in stored order {expected}")
    stamped = stamp_rows(rows, load_ts)
    if to_warehouse:
        load = warehouse.replace_slices if slices_only else warehouse.replace
        load(name, stamped, country_slice() if name == CITATIONS_TABLE else None)
        stamped = warehouse.read(name)
    if csv_dir is not None:
        write_csv(stamped.select(*[F.col(c).cast("string").alias(c) for c in stamped.columns]),
                  os.path.join(csv_dir, name), TABLE_COLUMNS[name])
    return stamped


def _summary(spark, tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def score_run_summary(land: Landing, settings: RunSettings, warehouse: Warehouse) -> DataFrame:
    """Build and publish the score fact; return each market's counts.

    ``assets`` are its selected brands, ``series_rows`` their report rows,
    ``filled_rows`` the zero-filled cells, ``sentiment_rows`` those with a sentiment and ``rows``
    what is left after collapsing, from ``first_date`` to ``last_date``. The
    written rows are counted while they are written.
    """
    cube = build_cube(land, settings)
    markets = [r["market"] for r in land.markets.select("market").collect()]
    written, own = Observation("score fact"), lambda m, c: F.when(F.col("market") == m, F.col(c))
    counts = [metric(own(m, "date")).alias(f"{name} {i}") for i, m in enumerate(markets)
              for name, metric in (("rows", F.count), ("first", F.min), ("last", F.max))]
    publish_table(warehouse, SCORES_TABLE, cube.rows().observe(written, *counts), settings.stamp())
    rows = land.spark.createDataFrame(
        [(m, *(written.get[f"{name} {i}"] for name in ("rows", "first", "last"))) for i, m in enumerate(markets)],
        "market string, rows bigint, first_date date, last_date date")
    assets = cube.brands.groupBy("market").agg(F.count(F.lit(1)).alias("assets"))
    slices = cube.slices.groupBy("market").agg(
        F.sum("series_rows").alias("series_rows"), F.count_if("observed").alias("_slices"),
        F.coalesce(F.sum(F.when(F.col("observed"), F.size("sentiments"))), F.lit(0)).alias("sentiment_rows"))
    return rows.join(assets, "market").join(slices, "market").select(
        "market", "assets", "series_rows", (F.col("_slices") * F.col("assets")).alias("filled_rows"), "sentiment_rows",
        "rows", "first_date", "last_date")


def publish_citations(land: Landing, settings: RunSettings, batch: DataFrame, warehouse: Warehouse,
                      refreshed: bool = False) -> DataFrame:
    """Merge a citation build into the stored fact.

    A full build replaces the stored rows of its countries. With ``refreshed``
    the batch comes from an incremental refresh, see :func:`merge_refresh`.
    Only countries of the batch are read and written, so one market's refresh
    costs the same however large the others are. A warehouse without the fact
    starts from the landed one.
    """
    known = warehouse.has(CITATIONS_TABLE)
    batch = batch.withColumn("date", F.date_format("date", "yyyy-MM-dd"))
    if known:
        # No more names than the region map lists: any other one has stopped the build.
        touched = [r[0] for r in batch.select(country_slice()).distinct().collect() if r[0]]
        stored = warehouse.read(CITATIONS_TABLE, touched).drop("load_date")
    else:
        stored = upgrade_geography(land.stored_citations, land.region_map).drop("load_date")
    if refreshed:
        watermarks = refresh_watermark(land.stored_citations, land.markets, land.region_map)
        merged = merge_refresh(stored, batch, land.markets, watermarks)
    else:
        merged = replace_country_slices(stored, batch)
    return publish_table(warehouse, CITATIONS_TABLE, merged.select(*CITATION_TEXT_COLUMNS), settings.stamp(), slices_only=known)


def repair_late_answers(land: Landing, settings: RunSettings, warehouse: Warehouse) -> DataFrame:
    """Append the citations of late answers to the stored fact; return them.

    Each repair is first kept as a version of its own table, which tells later
    runs what is repaired. It is then appended to the fact under that version's
    name, so a run that stopped in between is completed by the next one, and no
    answer is added twice.
    """
    earlier = warehouse.versions(LATE_TABLE)
    repaired = land.spark.read.parquet(*earlier) if earlier else None
    rows = late_citations(land, settings, repaired)
    current = warehouse.replace(LATE_TABLE, stamp_rows(rows, settings.stamp()))
    for repair in [*earlier, current]:
        text = land.spark.read.parquet(repair).withColumn("date", F.date_format("date", "yyyy-MM-dd"))
        warehouse.append(CITATIONS_TABLE, text.select(*TABLE_COLUMNS[CITATIONS_TABLE]), os.path.basename(repair).split("=")[-1],
                         country_slice())
    return land.spark.read.parquet(current).drop("load_date")


def publish_prompts(snapshot: DataFrame, settings: RunSettings, warehouse: Warehouse) -> DataFrame:
    """Replace the stored prompts that share a region with the snapshot by it; others stay."""
    merged = snapshot.select(*PROMPT_COLUMNS)
    if warehouse.has(PROMPTS_TABLE):
        merged = replace_prompt_slices(warehouse.read(PROMPTS_TABLE).select(*PROMPT_COLUMNS), merged)
    return publish_table(warehouse, PROMPTS_TABLE, merged, settings.stamp())


def publish_dimensions(dims: DataFrame, settings: RunSettings, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Replace the five slicer dimension tables."""
    return {
        f"dim_{d}": publish_table(warehouse, f"dim_{d}", dims.where(F.col("dimension") == d)
                                  .select(F.col("value").alias(d)), settings.stamp())
        for d in DIMENSIONS
    }


def star_schema_refresh(land: Landing, settings: RunSettings, root: str) -> DataFrame:
    """Daily run for all markets in one plan per table: score cube, prompt
    snapshot and citation refresh merged into the combined facts, then the
    five slicer dimensions rebuilt; every table stamped with one load time.
    Returns the row count of each published table."""
    warehouse = Warehouse(land.spark, os.path.join(root, "warehouse"), TABLE_COLUMNS)
    stamp = settings.stamp()
    scores = publish_table(warehouse, SCORES_TABLE, score_cube(land, settings), stamp)

    prompts = publish_prompts(prompt_snapshot(land.prompts, land.markets), settings, warehouse)

    batch = staged(citation_incremental_refresh(land, settings), "refreshed-citations")
    citations = publish_citations(land, settings, batch, warehouse, refreshed=True)

    dims = staged(slicer_dimensions(citations, scores), "dimensions")
    tables = {SCORES_TABLE: scores, PROMPTS_TABLE: prompts, CITATIONS_TABLE: citations}
    tables |= publish_dimensions(dims, settings, warehouse)
    return _summary(land.spark, tables)


def conform_scores(rows: DataFrame) -> DataFrame:
    """Score text cells to typed columns: blank metrics of the required pair
    become 0, other blanks NULL, booleans from 'true', '1' or 'yes'. A date that is none fails."""
    def num(c: str, required: bool) -> Column:
        v = F.when(~is_blank(c), F.col(c).cast("double"))
        return F.coalesce(v, F.lit(0.0)) if required else v

    return rows.select(
        "market", strict_iso_day("date").alias("date"), "country", "region", "topic", "platform", "asset",
        conform_boolean("is_owned").alias("is_owned"),
        num("visibility", True).alias("visibility"),
        num("share_of_voice", True).alias("share_of_voice"),
        num("average_position", False).alias("average_position"),
        num("positive_sentiment", False).alias("positive_sentiment"),
    )


def conform_export(name: str, cells: DataFrame) -> DataFrame:
    """Typed rows of a table from the text cells of its exported file. Empty
    cells are NULL, but prompt text and a prompt's topic are never NULL."""
    if name == SCORES_TABLE:
        return collapse_repeated(staged(conform_scores(cells), "reloaded-scores")).select(*SCORE_COLUMNS)
    if name == CITATIONS_TABLE:
        typed = conform_stored_citations(cells).withColumn("date", F.date_format("date", "yyyy-MM-dd"))
        return typed.select(*CITATION_TEXT_COLUMNS)
    if name == PROMPTS_TABLE:
        cells = cells.fillna("", ["prompt", "topic"])
    return cells.drop("load_date")


def reload_exports(warehouse: Warehouse, exports: str, restamped: str, settings: RunSettings,
                   names: Sequence[str]) -> dict[str, DataFrame]:
    """Replace each named table by its exported file, all under one load stamp.

    ``exports`` holds one CSV folder per table. A table without one stays as it
    was, and so does a table whose load fails. The files are written anew under
    ``restamped`` with the stamp. Returns the reloaded tables, read back.
    """
    stamp = settings.stamp()
    paths = {name: os.path.join(exports, name) for name in names}
    return {
        name: publish_table(warehouse, name, conform_export(name, read_csv(warehouse.spark, path, TABLE_COLUMNS[name])),
                            stamp, restamped)
        for name, path in paths.items() if path_exists(warehouse.spark, path)
    }


def sorted_table_exports(tables: dict[str, DataFrame], settings: RunSettings, root: str) -> DataFrame:
    """Write tables as CSV files in the order of their leading columns.

    ``tables`` maps a name of ``EXPORT_ORDER`` to its rows. NULL and empty text
    are equal and come first; other text goes by code point. Returns the
    place of every row: table_name, row_number and its ordering values.
    """
    places = []
    for name, rows in tables.items():
        values = F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in EXPORT_ORDER[name]])
        numbered = numbered_in_order(stamp_rows(rows, settings.stamp()).withColumn("sort_values", values), [F.col("sort_values")])
        write_sorted_export(numbered.drop("sort_values"), os.path.join(root, name))
        places.append(numbered.select(F.lit(name).alias("table_name"), "row_number", "sort_values"))
    return reduce(DataFrame.unionByName, places)


def publish_tables(land: Landing, settings: RunSettings, root: str) -> DataFrame:
    """Publish the score cube and the prompt snapshot to both the warehouse
    and CSV under one stamp; returns the row count of each."""
    warehouse = Warehouse(land.spark, os.path.join(root, "warehouse"), TABLE_COLUMNS)
    stamp = settings.stamp()
    csv_dir = os.path.join(root, "csv")
    tables = {
        SCORES_TABLE: publish_table(warehouse, SCORES_TABLE, score_cube(land, settings), stamp, csv_dir),
        PROMPTS_TABLE: publish_table(
            warehouse, PROMPTS_TABLE, prompt_snapshot(land.prompts, land.markets).select(*PROMPT_COLUMNS),
            stamp, csv_dir,
        ),
    }
    return _summary(land.spark, tables)
