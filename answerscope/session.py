"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "answerscope", driver_memory: str = "16g") -> SparkSession:
    """A session with the settings the jobs rely on.

    UTC session time (dates are parsed from ISO text and zones are converted
    explicitly), adaptive execution with skew-join splitting, and no web UI.
    On a cluster, pass the real master and leave partitions to the caller;
    ``driver_memory`` only takes effect when the session starts the JVM.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "8k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
    )
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Executors and the driver must all reach it, so on a cluster the setting is
    required. Only a local session without it gets a temporary folder, one for
    each application.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return _local_dir(spark.sparkContext.applicationId)


@functools.cache
def _local_dir(application_id: str) -> str:
    return tempfile.mkdtemp(prefix=f"answerscope-{application_id}-")


def staging_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder that no other table or run uses."""
    return f"{checkpoint_dir(spark)}/stage-{name}-{uuid.uuid4().hex}"


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once as a table in the checkpoint folder and read it back.

    Later steps then start from the table, also after executors are lost.
    """
    path = staging_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
