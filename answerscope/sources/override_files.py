"""Category override files: one headered CSV of domain and category per market, named after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.sources.warehouse import CSV_READ_OPTIONS, children

SUFFIX = ".csv"


def read_override_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rules (``market``, ``line``, ``domain``, ``category``) of all files in a folder.

    The name of ``<market>.csv`` is the only sign of its market; ``line`` follows the order in
    the file. A market without a file has no rules, and so has a missing or empty folder.
    """
    if not any(name.endswith(SUFFIX) for name in children(spark, folder)):
        return spark.createDataFrame([], "market string, line bigint, domain string, category string")
    # A byte-order mark may precede the header, so its names are not compared.
    options = CSV_READ_OPTIONS | {"enforceSchema": "true", "pathGlobFilter": f"*{SUFFIX}"}
    cells = spark.read.schema("domain string, category string").options(**options).csv(folder)
    # With quoted line breaks allowed, no file is split: ids rise with its lines.
    return cells.select(F.regexp_replace("_metadata.file_name", r"\.csv$", "").alias("market"),
                        F.monotonically_increasing_id().alias("line"), "domain", "category")
