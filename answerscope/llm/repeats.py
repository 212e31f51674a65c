"""Passages of documents that already occur earlier in the corpus.

A passage is a window of ``WINDOW`` consecutive words. Two equal windows may start
anywhere, so only some positions need comparing: those whose remainder modulo
``PERIOD`` is in a difference cover. For any two start positions a shift below the
period exists that takes both to cover positions, so equal windows share a hash of
``ANCHOR`` words, their anchor, at the same distance from their starts. Windows
around anchors that occur more than once are then compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)  # every difference modulo 13 is one of two of these
ANCHOR = WINDOW - PERIOD + 1
# Two odd factors of rolling hashes, together 128 bits.
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
# Hashes compared at once within a task.
CHUNK = 1 << 20
MARK = -(1 << 31)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").split()  # on bytes: ASCII white space only


def _rolled(words: np.ndarray, length: int, factor: int) -> np.ndarray:
    """Hash of each ``length`` words in a row."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(factor) + words[i:i + n]
    return total ^ (total >> np.uint64(32))


def _hashed(text: str | None) -> np.ndarray:
    words = words_of(text)
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _aside(docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Keys that spread rows which need no comparison any more."""
    return (docs * np.int64(0x5851F42D4C957F2D)) ^ (places * np.int64(0x14057B7EF767814F))


def _packed(hashes: np.ndarray, buckets: int, /, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket of keys, with arrays of its values: these shuffle in half the bytes of single rows."""
    bucket = (hashes.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    filled, begins = np.unique(bucket[order], return_index=True)
    offsets = pa.array(np.r_[begins, len(order)].astype(np.int32))
    arrays = {name: pa.ListArray.from_arrays(offsets, pa.array(values[order])) for name, values in columns.items()}
    return pa.RecordBatch.from_pydict({"bucket": pa.array(filled), **arrays})


def _unpacked(packed: DataFrame) -> DataFrame:
    """Single rows again, all of a bucket in one partition."""
    values = packed.columns[1:]
    return packed.repartition("bucket").select("bucket", F.inline(F.arrays_zip(*values)))


def _anchors(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Anchors (key, doc, place), packed.

    If a chunk of documents repeats an anchor, its rows go aside with place
    -1 - p for p, and one ``MARK`` stands for them under its hash, so a very
    common anchor never fills one task.
    """
    keys, docs, places, size = [], [], [], 0

    def compared() -> pa.RecordBatch:
        key, doc, place = np.concatenate(keys).view(np.int64), np.concatenate(docs), np.concatenate(places)
        shared, which, count = np.unique(key, return_inverse=True, return_counts=True)
        known = count[which] > 1
        marks = shared[count > 1]
        key = np.r_[np.where(known, _aside(doc, place), key), marks]
        # Half a hash will do: a chance match only has some more windows compared.
        return _packed(key, buckets, key=(key >> 32).astype(np.int32), doc=np.r_[doc, np.zeros(len(marks), np.int64)],
                       place=np.r_[np.where(known, -1 - place, place), np.full(len(marks), MARK)].astype(np.int32))

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            rolled = _rolled(_hashed(text.as_py()), ANCHOR, FACTORS[0])
            place = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(rolled)) % PERIOD])
            keys.append(rolled[place])
            docs.append(np.full(len(place), doc, np.int64))
            places.append(place)
            size += len(place)
            if size >= CHUNK:
                yield compared()
                keys, docs, places, size = [], [], [], 0
    if size:
        yield compared()


def _windows(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Windows (h1, h2, doc, start, n) that hold a repeated anchor, packed.

    Of equal windows in a chunk only the first one is still open, with n = 0;
    the others are repeats and go aside as runs of n windows.
    """
    found: list[tuple[np.ndarray, ...]] = []
    size = 0

    def compared() -> pa.RecordBatch:
        h1, h2, doc, start = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((start, doc, h2, h1))
        h1, h2, doc, start = h1[order], h2[order], doc[order], start[order]
        new = np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (doc != doc[first]) | (start != start[first])
        order = np.lexsort((start[later], doc[later]))
        known_doc, known_start = doc[later][order], start[later][order]
        begins = np.flatnonzero(np.r_[True, (known_doc[1:] != known_doc[:-1]) | (np.diff(known_start) > 1)][:len(order)])
        last = np.r_[begins[1:], len(order)][:len(begins)] - 1
        n = known_start[last] - known_start[begins] + 1
        run_doc, run_start = known_doc[begins], known_start[begins]
        h1 = np.r_[h1[new].view(np.int64), _aside(run_doc, run_start)]
        return _packed(h1, buckets, h1=h1, h2=np.r_[h2[new].view(np.int64), run_start], doc=np.r_[doc[new], run_doc],
                       start=np.r_[start[new], run_start].astype(np.int32),
                       n=np.r_[np.zeros(new.sum(), np.int64), n].astype(np.int32))

    for batch in batches:
        for doc, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            if not places.is_valid:
                continue
            words = _hashed(text.as_py())
            around = np.asarray(places.values)[:, None] - np.arange(PERIOD)
            near = np.zeros(max(0, len(words) - WINDOW + 1), bool)
            near[around[(around >= 0) & (around < len(near))]] = True
            start = np.flatnonzero(near)
            found.append((*(_rolled(words, WINDOW, f)[start] for f in FACTORS), np.full(len(start), doc, np.int64), start))
            size += len(start)
            if size >= CHUNK:
                yield compared()
                found, size = [], 0
    if size:
        yield compared()


def _kept(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    rows = []
    for text, removed in zip(texts, runs):
        words = words_of(text)
        if removed is None:
            rows.append((len(words), 0, b" ".join(words).decode()))
            continue
        change = np.zeros(len(words) + 1, np.int64)
        for run in removed:
            change[run["start"]] += 1
            change[run["start"] + run["n"] + WINDOW - 1] -= 1
        keep = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        rows.append((len(words), len(words) - len(keep), b" ".join([words[i] for i in keep.tolist()]).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words left joined by one space.

    A word goes if a window over it also starts earlier: in a document of a
    smaller id, or before it in the same document. Windows are compared on the
    input texts. Null texts have no words. Ids are whole numbers; documents
    without one are neither compared nor changed. Identical repeated rows are
    one document, and each gets its result. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = _unpacked(texts.where("doc is not null").mapInArrow(
        lambda batches: _anchors(batches, buckets), "bucket int, key array<int>, doc array<long>, place array<int>"))
    shared = (
        anchors.withColumn("rows", F.count(F.lit(1)).over(Window.partitionBy("bucket", "key")))
        .where(f"place != {MARK} and (place < 0 or rows > 1)")
        .groupBy("doc").agg(F.collect_list(F.expr("if(place < 0, -1 - place, place)")).alias("places"))
    )
    # Both joins read one shuffle of the texts; outer joins keep its plan the same.
    windows = _unpacked(texts.join(shared.hint("shuffle_hash"), "doc", "left").mapInArrow(
        lambda batches: _windows(batches, buckets),
        "bucket int, h1 array<long>, h2 array<long>, doc array<long>, start array<int>, n array<int>"))
    first = F.min(F.struct("doc", "start")).over(Window.partitionBy("bucket", "h1", "h2"))
    repeats = (
        windows.withColumn("first", first)
        .where((F.col("n") > 0) | (F.struct("doc", "start") > F.col("first")))
        .groupBy("doc").agg(F.collect_list(F.struct("start", F.greatest("n", F.lit(1)).alias("n"))).alias("runs"))
    )
    kept = F.pandas_udf(_kept, "n_words long, n_removed long, kept string")
    return texts.join(repeats.hint("shuffle_hash"), "doc", "left").select(
        F.col("doc").alias(id_col), kept("text", "runs").alias("result")).select(id_col, "result.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    left = drop_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
