"""Shared fixtures: one local Spark session and the landed test folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

import os

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "answers", "visibility_daily", "sentiment_reports", "stored_citations", "author_lookups", "prompts",
    "topics", "brand_catalog", "markets", "region_map", "domain_overrides", "suffix_rules",
]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("answerscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def compiled_only(spark):
    """Fail where generated code doesn't compile, rather than go on slowly without it."""
    spark.conf.set("spark.sql.codegen.fallback", "false")
    yield
    spark.conf.unset("spark.sql.codegen.fallback")


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_folder() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def duck(small_folder):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_folder}/{t}.parquet')")
    yield con
    con.close()
