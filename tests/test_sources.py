"""Raw deliveries and override files, on small made-up rows."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from answerscope.operators.answers import without_copies
from answerscope.operators.citations import domain_override_map
from answerscope.sources.override_files import read_override_files
from answerscope.sources.raw_answers import landed_answers


def test_names_come_as_text_or_record(spark):
    names = ["Plain", "  padded ", "", "12", "[1]", '{"name": "x"}', "Ünï", None]
    lines = [{"answer_id": i, "model": name, "topic": {"name": name}, "region": None, "landed_at": "2026-12-01T08:00:00.123456Z",
              "tags": [], "mentions": ["b", "a", "b"]} for i, name in enumerate(names)]
    lines += [lines[0], {"answer_id": 99, "prompt": {}}]
    folder = tempfile.mkdtemp(prefix="raw-")
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as out:
        out.write("\n".join(map(json.dumps, lines)))
    found = {r["answer_id"]: r for r in landed_answers(spark, folder).withColumn("landed_at", F.col("landed_at").cast("string")).collect()}
    assert [found[i]["platform"] for i in range(len(names))] == names == [found[i]["topic"] for i in range(len(names))]
    assert found[0]["landed_at"] == "2026-12-01 08:00:00.123456" and found[0]["country"] is None
    assert found[0]["tags"] == [] and found[0]["citations"] is None and found[0]["mentions"] == ["b", "a", "b"]
    assert found[99]["prompt"] is None and len(found) == len(names) + 1


def test_copies_of_answers_go_without_comparing_whole_rows(spark):
    folder = tempfile.mkdtemp(prefix="answers-")
    rows = spark.createDataFrame([(i % 7, f"text {i % 7}") for i in range(10)], "answer_id bigint, prompt string")
    for part in range(2):
        rows.repartition(3).write.mode("append").parquet(f"{folder}/{part}")
    landed = spark.read.parquet(f"{folder}/*")
    once = without_copies(landed)
    assert sorted(map(tuple, once.collect())) == [(i, f"text {i}") for i in range(7)]
    plan = once._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and all("answer_id" in line and "prompt" not in line for line in shuffled)
    assert without_copies(rows).count() == 7


def test_override_files_tell_their_market_by_name(spark):
    folder = tempfile.mkdtemp(prefix="overrides-")
    files = {"north": "\ufeffdomain,category\nA.com ,social\n,ugc\na.com.,\"e, x\"\n", "south": "domain,category\n\ufeffb.com,\nc.com,ugc\n"}
    for market, text in files.items():
        with open(os.path.join(folder, f"{market}.csv"), "w", encoding="utf-8") as out:
            out.write(text)
    found = {(r["market"], r["domain_key"]): r["category"] for r in domain_override_map(read_override_files(spark, folder)).collect()}
    assert found == {("north", "a.com"): "e, x", ("south", "b.com"): None, ("south", "c.com"): "ugc"}
    assert read_override_files(spark, folder + "/missing").count() == 0
