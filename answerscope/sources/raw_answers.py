"""Raw answer deliveries: JSON in which a name is plain text or a record with a name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerscope.operators.answers import without_copies
from answerscope.session import staged
from answerscope.sources.tables import ANSWERS

NAMES = {"model": "platform", "topic": "topic", "region": "country", "prompt": "prompt"}
# Landed fields as they are delivered: each name is of either form, so it is read as a variant.
RAW_ANSWERS = T.StructType([
    T.StructField(f.name, T.VariantType() if f.name in NAMES else f.dataType) for f in ANSWERS.fields
])


def name_of(value: Column) -> Column:
    """The name in a text or a record; NULL if the value, the record or its name is missing.

    Text stays as it is, also if it looks like a number or a record.
    """
    record = F.schema_of_variant(value).startswith("OBJECT")
    return F.when(record, F.try_variant_get(value, "$.name", "string")).otherwise(F.try_variant_get(value, "$", "string"))


def landed_answers(spark: SparkSession, path: str) -> DataFrame:
    """Raw answer files (one JSON object a line) as typed rows, each answer once.

    ``platform``, ``topic``, ``country`` and ``prompt`` are the plain names. A file with a
    broken line fails rather than losing an answer.
    """
    options = {"mode": "FAILFAST", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    raw = spark.read.schema(RAW_ANSWERS).options(**options).json(path)
    typed = raw.select(*[name_of(F.col(f.name)).alias(NAMES[f.name]) if f.name in NAMES else F.col(f.name) for f in RAW_ANSWERS])
    return without_copies(staged(typed, "typed-answers"))
