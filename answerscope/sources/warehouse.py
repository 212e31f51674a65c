"""Warehouse tables with all-or-nothing replacement, and CSV exports.

A table is a folder of loads. A load replaces the whole table, replaces some
slices of it (such as countries) or adds rows. Parquet's job commit writes
``_SUCCESS`` only after every task has written, and readers only follow
committed loads. A failed or interrupted load therefore leaves readers on the
old rows, slices that a load doesn't hold keep their files, and nothing is ever
deleted in place.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "v="
SLICES_PREFIX = "slices="
BATCH_PREFIX = "added="
SLICE_COLUMN = "slice"
NO_SLICE = "slice=__HIVE_DEFAULT_PARTITION__"
COMMIT_MARKER = "_SUCCESS"

# Text files whose cells may hold line breaks, or that are compressed, are read by
# one task each. This bounds them, however many rows a task writes.
ROWS_PER_TEXT_FILE = 100_000

# CSV dialect of exports: quotes doubled, padding kept, quoted newlines.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


class UnknownTable(ValueError):
    """A table name or column order the warehouse does not accept."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


class Warehouse:
    """Versioned Parquet tables under one root folder.

    ``schemas`` fixes the accepted tables and their column order; a load
    with an unknown table or another column order is rejected before any
    write.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, list[str]] | None = None):
        self.spark = spark
        self.root = root
        self.schemas = schemas

    def table_dir(self, name: str) -> str:
        return os.path.join(self.root, name)

    def check(self, name: str, df: DataFrame) -> None:
        if self.schemas is None:
            return
        if name not in self.schemas:
            raise UnknownTable(f"unknown table {name!r}")
        if df.columns != self.schemas[name]:
            raise UnknownTable(f"{name}: columns {df.columns} are not {self.schemas[name]}")

    def _loads(self, name: str, *prefixes: str) -> list[str]:
        """Committed loads of some kinds, oldest first."""
        base = self.table_dir(name)
        found = [c for c in children(self.spark, base) if c.startswith(prefixes)
                 and path_exists(self.spark, os.path.join(base, c, COMMIT_MARKER))]
        return [os.path.join(base, c) for c in sorted(found, key=lambda c: c.split("=")[1])]

    def versions(self, name: str) -> list[str]:
        """Committed full loads, oldest first."""
        return self._loads(name, VERSION_PREFIX)

    def _write(self, name: str, rows: DataFrame, prefix: str, slice_by: Column | None, suffix: str = "") -> str:
        self.check(name, rows)
        stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
        target = os.path.join(self.table_dir(name), prefix + stamp + suffix)
        if slice_by is None:
            rows.write.mode("errorifexists").parquet(target)
        else:
            # Few files per slice, while adaptive execution splits large slices.
            sliced = rows.withColumn(SLICE_COLUMN, slice_by).hint("rebalance", SLICE_COLUMN)
            sliced.write.mode("errorifexists").partitionBy(SLICE_COLUMN).parquet(target)
        return target

    def replace(self, name: str, rows: DataFrame, slice_by: Column | None = None) -> str:
        """Replace the table by ``rows``, cut into slices if ``slice_by`` is
        given; return the load's folder once committed."""
        return self._write(name, rows, VERSION_PREFIX, slice_by)

    def replace_slices(self, name: str, rows: DataFrame, slice_by: Column) -> str:
        """Replace the slices that ``rows`` hold and leave all others alone.
        Rows without a slice (NULL) are added to the stored ones."""
        if any(child.endswith(".parquet") for path in self._current(name).get("", []) for child in children(self.spark, path)):
            raise ValueError(f"table {name!r} is not stored in slices")
        return self._write(name, rows, SLICES_PREFIX, slice_by)

    def append(self, name: str, rows: DataFrame, batch: str, slice_by: Column | None = None) -> None:
        """Add ``rows`` without rewriting the table. A batch that was added
        before, to whatever version, is not added again."""
        if not any(path.endswith(f"={batch}") for path in self._loads(name, BATCH_PREFIX)):
            self._write(name, rows, BATCH_PREFIX, slice_by, f"={batch}")

    def _current(self, name: str) -> dict[str, list[str]]:
        """Folders that hold the table's rows now, by slice folder ("": not sliced)."""
        loads = self._loads(name, VERSION_PREFIX, SLICES_PREFIX, BATCH_PREFIX)
        kinds = [os.path.basename(load).split("=")[0] + "=" for load in loads]
        if VERSION_PREFIX not in kinds:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        newest = len(kinds) - 1 - kinds[::-1].index(VERSION_PREFIX)
        held: dict[str, list[str]] = {}
        for load, kind in zip(loads[newest:], kinds[newest:]):
            slices = [c for c in children(self.spark, load) if c.startswith(f"{SLICE_COLUMN}=")]
            for part in slices or [""]:
                known = held.get(part, []) if kind == BATCH_PREFIX or part in ("", NO_SLICE) else []
                held[part] = [*known, os.path.join(load, part) if part else load]
        return held

    def read(self, name: str, slices: Collection[str] | None = None) -> DataFrame:
        """The table's rows, or only those of some slices."""
        held = self._current(name)
        chosen = [path for part, paths in held.items() for path in paths
                  if slices is None or unquote(part.removeprefix(f"{SLICE_COLUMN}=")) in slices]
        every = self.spark.read.parquet(*(chosen or next(iter(held.values()))))
        return every if chosen else every.limit(0)

    def has(self, name: str) -> bool:
        return bool(self.versions(name))


def write_csv(rows: DataFrame, path: str, columns: list[str], compression: str = "none") -> str:
    """Write fixed columns as headered UTF-8 CSV part files under ``path``.

    Every part starts with the header; cells with commas, quotes, newlines
    or edge spaces are quoted and quotes doubled; padding is kept. No part has
    more than ``ROWS_PER_TEXT_FILE`` rows.
    """
    rows.select(*columns).write.mode("errorifexists").options(
        **CSV_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_TEXT_FILE, compression=compression).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headered CSV with every cell a string; a header with other names
    or another order is an error."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def stamp_rows(rows: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """One load stamp, the same on every row of a publish."""
    return rows.withColumn("load_date", F.lit(load_ts.isoformat(sep=" ")).cast("timestamp_ntz"))
