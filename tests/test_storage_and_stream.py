"""Warehouse replaces, CSV round trips and the resumable backfill stream."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from answerscope.plans import exports
from answerscope.settings import RunSettings
from answerscope.sources import warehouse as wh
from answerscope.sources.tables import ANSWERS, Landing
from tests.compare import diff


def fresh_dir(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)


def test_failed_staging_leaves_target_untouched(spark):
    store = wh.Warehouse(spark, fresh_dir("wh-"))
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    store.replace("t", old)
    bad = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("load failed"))).otherwise(F.lit("x")).alias("k"),
        F.col("id").cast("int").alias("v"),
    )
    with pytest.raises(PySparkException):
        store.replace("t", bad)
    assert sorted(map(tuple, store.read("t").collect())) == [("a", 1), ("a", 1), ("b", 2)]
    new = spark.createDataFrame([("c", 3)], "k string, v int")
    store.replace("t", new)
    assert [tuple(r) for r in store.read("t").collect()] == [("c", 3)]


def test_unknown_table_and_column_order_are_rejected(spark):
    store = wh.Warehouse(spark, fresh_dir("wh-"), {"t": ["k", "v"]})
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    with pytest.raises(wh.UnknownTable):
        store.replace("other", df)
    with pytest.raises(wh.UnknownTable):
        store.replace("t", df.select("v", "k"))


def test_csv_parts_are_bounded_and_stay_in_order(spark, monkeypatch):
    monkeypatch.setattr(wh, "ROWS_PER_TEXT_FILE", 4)
    path = os.path.join(fresh_dir("csv-"), "out")
    wh.write_csv(spark.range(10).coalesce(1).selectExpr("string(id) id"), path, ["id"])
    parts = [open(os.path.join(path, name)).read().split() for name in sorted(os.listdir(path)) if name.endswith(".csv")]
    assert parts == [["id", *"0123"], ["id", *"4567"], ["id", *"89"]]


def test_compressed_csv_reads_back(spark):
    path = os.path.join(fresh_dir("csv-"), "out")
    wh.write_csv(spark.sql("select 'a\\nb' x, ' c' y"), path, ["x", "y"], compression="gzip")
    assert [tuple(r) for r in wh.read_csv(spark, path, ["x", "y"]).collect()] == [("a\nb", " c")]


def test_csv_round_trip_is_lossless(spark):
    # Cell values made up to exercise quoting, padding, newlines and Unicode.
    values = ["plain", "a,b", 'say "hi"', "line1\nline2", "  padded  ", "Ünïcødé ß", "", None, "\t"]
    df = spark.createDataFrame([(v, str(i)) for i, v in enumerate(values)], "a string, b string")
    path = os.path.join(fresh_dir("csv-"), "out")
    wh.write_csv(df, path, ["a", "b"])
    back = {r["b"]: r["a"] for r in wh.read_csv(spark, path, ["a", "b"]).collect()}
    expected = {str(i): (None if v == "" else v) for i, v in enumerate(values)}
    assert back == expected
    with pytest.raises(Exception):
        wh.read_csv(spark, path, ["b", "a"]).collect()


def _land_answers(spark, tiny_folder, target):
    answers = spark.read.schema(ANSWERS).parquet(os.path.join(tiny_folder, "answers.parquet"))
    parts = answers.randomSplit([0.4, 0.3, 0.3], seed=7)
    copies = answers.orderBy("answer_id").limit(20)
    for i, part in enumerate(parts + [copies]):
        part.write.parquet(os.path.join(target, f"batch{i}"))
    return answers


def _fact(spark, rows):
    return spark.createDataFrame(rows, "country string, url string")


def test_slices_are_replaced_in_place(spark):
    store, by = wh.Warehouse(spark, fresh_dir("wh-")), F.col("country")
    rows = lambda: sorted(map(tuple, store.read("t").collect()), key=repr)
    store.replace("t", _fact(spark, [("France", "old"), ("Côte d'Ivoire", "old"), ("A/B=%", "old"), (None, "old")]), by)
    files = {f for f in store.read("t").inputFiles() if "France" in f}
    store.replace_slices("t", _fact(spark, [("A/B=%", "new"), (None, "new")]), by)
    store.append("t", _fact(spark, [("A/B=%", "late"), ("France", "late")]), "b1", by)
    store.append("t", _fact(spark, [("France", "again")]), "b1", by)
    assert rows() == sorted([("France", "old"), ("France", "late"), ("Côte d'Ivoire", "old"), ("A/B=%", "new"), ("A/B=%", "late"),
                             (None, "old"), (None, "new")], key=repr)
    assert files <= set(store.read("t").inputFiles())
    assert sorted(r["url"] for r in store.read("t", ["France"]).collect()) == ["late", "old"]
    assert store.read("t", ["Peru"]).count() == 0
    before = rows()
    failing = _fact(spark, [("France", "x"), ("Spain", "y")]).withColumn(
        "url", F.when(F.col("url") == "y", F.raise_error(F.lit("load failed"))).otherwise(F.col("url")))
    with pytest.raises(PySparkException):
        store.replace_slices("t", failing, by)
    assert rows() == before
    store.replace_slices("t", _fact(spark, [("France", "new")]), by)
    assert [r["url"] for r in store.read("t", ["France"]).collect()] == ["new"]
    store.replace("u", _fact(spark, [("France", "old")]))
    with pytest.raises(ValueError):
        store.replace_slices("u", _fact(spark, [("France", "new")]), by)


def test_a_refresh_writes_only_its_own_countries(spark, tiny_folder):
    land, settings = Landing(spark, tiny_folder), RunSettings(as_of=dt.date(2027, 1, 1), load_ts=dt.datetime(2027, 1, 2, 7))
    store = wh.Warehouse(spark, fresh_dir("wh-"), exports.TABLE_COLUMNS)
    stored = [["2026-12-01", "t", "p", *[None] * 9, country, None] for country in ("France", "Brazil", None)]
    text = ", ".join(f"{c} string" for c in exports.CITATION_TEXT_COLUMNS)
    fact = exports.publish_table(store, exports.CITATIONS_TABLE, spark.createDataFrame(stored, text), settings.stamp())
    untouched = {f for f in fact.inputFiles() if "France" not in f}
    batch = spark.createDataFrame([["2026-12-02", "t", "new", *[None] * 9, " France", None]], text).withColumn("market", F.lit("m"))
    done = exports.publish_citations(land, settings, batch.withColumn("date", F.col("date").cast("date")), store)
    assert {(r["country"], r["platform"]) for r in done.collect()} == {(" France", "new"), ("Brazil", "p"), (None, "p")}
    assert untouched and untouched <= set(done.inputFiles())


def test_prompts_of_other_regions_stay(spark):
    settings = RunSettings(load_ts=dt.datetime(2027, 1, 2, 7))
    store = wh.Warehouse(spark, fresh_dir("wh-"), exports.TABLE_COLUMNS)
    prompts = lambda rows: spark.createDataFrame([(p, "t", None, r, None) for p, r in rows], ", ".join(f"{c} string" for c in exports.PROMPT_COLUMNS))
    exports.publish_prompts(prompts([("a", "France|Spain"), ("b", "Brazil")]), settings, store)
    done = exports.publish_prompts(prompts([("c", "spain")]), settings, store)
    assert {r["prompt"] for r in done.collect()} == {"b", "c"}


def test_reloaded_scores_merge_case_variants_and_need_real_dates(spark):
    columns = exports.TABLE_COLUMNS[exports.SCORES_TABLE]
    row = dict(market="m", date="2026-12-01", country="France", region="Europe", topic="T", platform="P", is_owned="true",
               visibility="0.2", share_of_voice="", average_position="", positive_sentiment="0.5", load_date=None)
    cells = lambda *rows: spark.createDataFrame([tuple((row | r)[c] for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))
    got = exports.conform_export(exports.SCORES_TABLE, cells({"asset": "ACME"}, {"asset": "Acme", "visibility": "0.4"})).collect()
    assert [(r["asset"], r["visibility"], r["share_of_voice"], r["is_owned"]) for r in got] == [("Acme", 0.4, 0.0, True)]
    with pytest.raises(PySparkException, match="malformed date"):
        exports.conform_export(exports.SCORES_TABLE, cells({"asset": "A", "date": "not a date"})).collect()


def test_tables_reload_from_their_exports(spark):
    # Cell values made up to exercise padding, quotes and line breaks.
    prompts = [(' say "hi"\nnow ', None, "a|b", None, "p", None), (None, "t", None, None, None, None)]
    root = fresh_dir("reload-")
    cells = spark.createDataFrame(prompts, ", ".join(f"{c} string" for c in exports.TABLE_COLUMNS["dim_prompt"]))
    wh.write_csv(cells, os.path.join(root, "exports", "dim_prompt"), cells.columns)
    store = wh.Warehouse(spark, os.path.join(root, "store"), exports.TABLE_COLUMNS)
    settings = RunSettings(load_ts=dt.datetime(2027, 1, 2, 7))
    done = exports.reload_exports(store, os.path.join(root, "exports"), os.path.join(root, "new"), settings, ["dim_prompt", "dim_topic"])
    assert list(done) == ["dim_prompt"] and not store.has("dim_topic")
    assert {tuple(r) for r in store.read("dim_prompt").collect()} == {
        (' say "hi"\nnow ', "", "a|b", None, "p", settings.load_ts), ("", "t", None, None, None, settings.load_ts)}


def test_exports_are_ordered_with_blanks_first(spark):
    rows = spark.createDataFrame([("b", "x"), (None, "z"), ("", "y"), ("B", "x"), (" a", "x")], "topic string, prompt string")
    settings = RunSettings(load_ts=dt.datetime(2027, 1, 2, 7))
    root = fresh_dir("sorted-")
    places = exports.sorted_table_exports({"dim_prompt": rows}, settings, root).orderBy("row_number").collect()
    expected = [["", "y"], ["", "z"], [" a", "x"], ["B", "x"], ["b", "x"]]
    assert [(r["row_number"], r["sort_values"]) for r in places] == list(enumerate(expected, 1))
    assert wh.read_csv(spark, os.path.join(root, "dim_prompt"), ["topic", "prompt", "load_date"]).count() == 5
