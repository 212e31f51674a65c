"""Scanning landed answers.

Answers arrive as upstream returns them; an answer can be delivered twice as
an identical row. The scan keeps visibility answers of each market's window,
once per answer, with only the fields the jobs read, so Parquet prunes the
rest at the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.functions.joins import bounded_broadcast
from answerscope.functions.text import iso_day

VISIBILITY = "visibility"

SCAN_COLUMNS = [
    "answer_id", "market", "date", "platform", "topic", "country", "prompt",
    "tags", "mentions", "citations", "citation_details",
]


def _flat(answers: DataFrame) -> DataFrame:
    return answers.select(
        "answer_id",
        "landed_at",
        "market",
        iso_day("date").alias("date"),
        F.col("model.name").alias("platform"),
        F.col("topic.name").alias("topic"),
        F.col("region.name").alias("country"),
        F.col("prompt.name").alias("prompt"),
        "tags",
        "mentions",
        "citations",
        "citation_details",
    )


def _text_window(answers: DataFrame, first: dt.date | None, last: dt.date) -> DataFrame:
    """Coarse filter on the raw ISO text that Parquet can push to row groups.

    ISO dates sort as text, and any suffix such as a time sorts after the bare
    date, so ``date < next day`` keeps every row of the last day.
    """
    cond = F.col("date") < F.lit((last + dt.timedelta(days=1)).isoformat())
    if first is not None:
        cond = cond & (F.col("date") >= F.lit(first.isoformat()))
    return answers.where(cond)


def without_copies(answers: DataFrame) -> DataFrame:
    """Each answer once. Only ids are compared: of an answer that landed several
    times, the copy at the first place in the landed files stays. Rows that were
    not read from files are compared whole."""
    try:
        placed = answers.withColumn("_at", F.struct(F.xxhash64("_metadata.file_path"), "_metadata.row_index"))
    except AnalysisException:
        return answers.distinct()
    repeated = placed.groupBy("answer_id").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    marked = placed.join(bounded_broadcast(repeated.drop("_n")), "answer_id", "left")
    return marked.where(F.col("_first").isNull() | (F.col("_at") == F.col("_first"))).select(*answers.columns)


def answers_scan(answers: DataFrame, markets: DataFrame, end: dt.date,
                 start: dt.date | None = None, columns: list[str] | None = None,
                 starts: DataFrame | None = None, dedupe: bool = True) -> DataFrame:
    """Visibility answers dated from each market's start date (or ``start``
    when given) through ``end`` inclusive, once per answer.

    ``starts`` may instead give a first day per market as (market, _start).
    With ``dedupe`` off, copies stay; the caller removes them after
    narrowing the rows (cheaper than comparing whole answers).
    ``analysis_type`` must be exactly 'visibility'; undated answers fall
    outside every range.
    """
    cols = columns or SCAN_COLUMNS
    if "answer_id" not in cols:
        raise ValueError("the scan keeps answer_id: copies are told apart by it")
    raw = answers.where(F.col("analysis_type") == VISIBILITY)
    raw = _text_window(raw, start, end)
    if dedupe:
        raw = without_copies(raw)
    flat = _flat(raw).where(F.col("date").isNotNull() & (F.col("date") <= F.lit(end)))
    if start is not None:
        flat = flat.where(F.col("date") >= F.lit(start))
    else:
        if starts is None:
            starts = markets.select("market", iso_day("start_date").alias("_start"))
        flat = flat.join(bounded_broadcast(starts), "market").where(F.col("date") >= F.col("_start")).drop("_start")
    return flat.select(*cols)


def complete_days(answers: DataFrame, as_of: dt.date, lookback_days: int) -> DataFrame:
    """Answers dated before ``as_of``, undated ones kept, with the fixed scan
    end (the day before) and lookback start on every row. Repeated
    deliveries stay."""
    scan_end = as_of - dt.timedelta(days=1)
    lookback_start = scan_end - dt.timedelta(days=lookback_days - 1)
    return (
        answers.select("answer_id", "market", iso_day("date").alias("date"))
        .where(F.col("date").isNull() | (F.col("date") < F.lit(as_of)))
        .withColumn("scan_end", F.lit(scan_end))
        .withColumn("lookback_start", F.lit(lookback_start))
    )
