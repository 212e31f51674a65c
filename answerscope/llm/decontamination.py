"""Benchmark items found in training documents, also when paraphrased or edited.

Rare word trigrams of the items seed the search: those that few items share, and the
rarer half of each item's trigrams in any case, since an edited copy keeps only some.
Where the document around a seed holds enough of the item's words, the item is aligned
to it by Smith-Waterman on words, and the score decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Share of an item's words that a copy must still hold, as an alignment score.
MIN_SCORE = 0.5
# But at least so many words, or the whole of a shorter item: fewer are an ordinary phrase.
MIN_WORDS = 8
SEED_WORDS = 3
# A trigram of more items than this is common.
RARE_ITEMS = 20
# Alignment: a matching word counts 1, a replaced, missing or added one costs this.
EDIT_COST = 0.25
# Items searched in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
# Cells of alignment tables that are filled at once.
CELLS = 1 << 22
_PLAIN = bytes.maketrans(b".,;:!?\"'()[]", b" " * 12)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8").translate(_PLAIN).split()


def least_score(words: int) -> float:
    """The score from which a text holds an item of so many words."""
    return max(MIN_SCORE, min(1.0, MIN_WORDS / max(words, 1)))


def align(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row of ``items`` with the same row of ``windows``.

    Word numbers; negative ones match nothing. Cells are filled along
    antidiagonals, for all rows at once.
    """
    count, length = items.shape
    span = windows.shape[1]
    padded = np.full((count, span + 2 * length), -1, windows.dtype)
    padded[:, length:length + span] = windows
    reverse = padded[:, ::-1]
    before = np.zeros((count, length + 1), np.float32)
    last = np.zeros((count, length + 1), np.float32)
    best = np.zeros(count, np.float32)
    for d in range(length + span - 1):
        at = span + length - 1 - d  # word d - i of the window stands beside word i of the item
        other = reverse[:, at:at + length]
        step = np.where((items == other) & (items >= 0), np.float32(1), np.float32(-EDIT_COST))
        now = np.zeros_like(last)
        np.maximum(before[:, :-1] + step, np.maximum(last[:, :-1], last[:, 1:]) - np.float32(EDIT_COST), out=now[:, 1:])
        np.maximum(now, 0, out=now)
        np.maximum(best, now.max(axis=1), out=best)
        before, last = last, now
    return best


class Items:
    """Benchmark items as word numbers, with the places of their trigrams."""

    def __init__(self, texts: list[str]):
        split = [words_of(t) for t in texts]
        self.number = {w: i for i, w in enumerate(dict.fromkeys(w for words in split for w in words))}
        self.words = [np.array([self.number[w] for w in words], np.int64) for words in split]
        codes = [self.trigrams(w) for w in self.words]
        self.codes = np.concatenate(codes) if codes else np.zeros(0, np.int64)
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        self.place = np.concatenate([np.arange(len(c)) for c in codes]) if codes else self.codes
        self.whole: dict[bytes, list[int]] = {}
        for item, words in enumerate(self.words):
            if 0 < len(words) < SEED_WORDS:
                self.whole.setdefault(words.tobytes(), []).append(item)
        order = np.argsort(self.codes, kind="stable")
        order = order[self._rare()[order]]
        self.codes, self.item, self.place = self.codes[order], self.item[order], self.place[order]

    def _rare(self) -> np.ndarray:
        """Which trigrams of the items are seeds."""
        held, which = np.unique(self.codes, return_inverse=True)
        pairs = np.unique(np.stack([which, self.item]), axis=1)
        items = np.bincount(pairs[0], minlength=len(held))[which]
        by = np.lexsort((items, self.item))
        size = np.bincount(self.item, minlength=len(self.words))
        rank = np.empty(len(by), np.int64)
        rank[by] = np.arange(len(by)) - (np.cumsum(size) - size)[self.item[by]]
        return (items <= RARE_ITEMS) | (2 * rank < size[self.item])

    def trigrams(self, words: np.ndarray) -> np.ndarray:
        """One number for each three words in a row; -1 if the items lack one of them."""
        n, size = max(0, len(words) - SEED_WORDS + 1), len(self.number)
        a, b, c = (words[i:i + n] for i in range(SEED_WORDS))
        return np.where((a >= 0) & (b >= 0) & (c >= 0), (a * size + b) * size + c, -1)

    def read(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))

    def windows(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """Item, first and end word of the stretches of a document that may hold it."""
        codes = self.trigrams(words)
        at = np.flatnonzero(codes >= 0)
        low = np.searchsorted(self.codes, codes[at])
        n = np.searchsorted(self.codes, codes[at], side="right") - low
        if not n.sum():
            return []
        hit = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        found: list[tuple[int, int, int]] = []
        for item, start in sorted(set(zip(self.item[hit].tolist(), (np.repeat(at, n) - self.place[hit]).tolist()))):
            length = len(self.words[item])
            first, end = max(0, start - length // 2), min(len(words), start + length + length // 2 + 1)
            # Stretches join while short; longer ones overlap, so one of them holds a whole copy.
            if found and found[-1][0] == item and end - found[-1][1] <= 4 * length:
                found[-1] = (item, found[-1][1], max(end, found[-1][2]))
            else:
                found.append((item, first, end))
        return found

    def search(self, texts) -> list[dict[int, float]]:
        """For each text the items found in it, with their scores."""
        out: list[dict[int, float]] = [{} for _ in texts]
        tasks: list[tuple[int, int, np.ndarray]] = []
        cells = 0
        present = np.zeros(len(self.number) + 1, bool)  # by word number; the last is for unknown words

        def flush() -> None:
            tasks.sort(key=lambda t: (len(self.words[t[1]]), len(t[2])))
            while tasks:
                length, span = len(self.words[tasks[-1][1]]), len(tasks[-1][2])
                part = [tasks.pop() for _ in range(min(len(tasks), max(1, CELLS // (length + span) // 8)))]
                items, stretch = np.full((len(part), length), -1), np.full((len(part), max(len(p[2]) for p in part)), -1)
                for row, (_, item, words) in enumerate(part):
                    items[row, :len(self.words[item])] = self.words[item]
                    stretch[row, :len(words)] = words
                for (owner, item, _), score in zip(part, align(items, stretch).tolist()):
                    score /= len(self.words[item])
                    if score >= least_score(len(self.words[item])) and score > out[owner].get(item, 0):
                        out[owner][item] = score

        for owner, text in enumerate(texts):
            words = self.read(text)
            if len(words) < SEED_WORDS:
                out[owner] = dict.fromkeys(self.whole.get(words.tobytes(), ()), 1.0)
            for item, first, end in self.windows(words):
                # No alignment scores more than the item's words that occur in the stretch.
                present[words[first:end]] = True
                shared = np.count_nonzero(present[self.words[item]])
                present[words[first:end]] = False
                if shared >= least_score(len(self.words[item])) * len(self.words[item]):
                    tasks.append((owner, item, words[first:end]))
                    cells += (end - first) * len(self.words[item])
            if cells > CELLS:
                flush()
                cells = 0
        flush()
        return out


def _passes(items: DataFrame, item_id: str, item_text: str) -> Iterator[tuple[Items, list]]:
    """Searchers for blocks of the items, each with the ids of its items."""
    block: list = []
    rows = items.select(item_id, item_text).where(F.col(item_text).isNotNull()).toLocalIterator()
    while True:
        row = next(rows, None)
        if row is not None:
            block.append(row)
        if block and (row is None or len(block) == ITEMS_PER_PASS):
            yield Items([r[1] for r in block]), [r[0] for r in block]
            block = []
        if row is None:
            return


def _found(text: Column, searcher: Items) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(searcher)

    @F.pandas_udf("array<struct<item: int, score: double>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item": i, "score": s} for i, s in sorted(f.items())] for f in shared.value.search(texts)])

    return search(text)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds: ids and ``score``.

    The score is 1 for a whole copy; half of a long item is enough, but eight words at
    least, or all of a shorter item. Items of one or two words are only found in
    documents that hold nothing else. Null and empty texts and items hold nothing.
    Repeated documents or items give repeated rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), items.schema[item_id].dataType
    found = spark.createDataFrame([], f"`{id_col}` {id_type}, `{item_id}` {item_type.simpleString()}, score double")
    for searcher, ids in _passes(items, item_id, item_text):
        hits = docs.select(F.col(id_col), F.explode(_found(F.col(text_col), searcher)).alias("hit"))
        names = F.array(*[F.lit(i).cast(item_type) for i in ids])
        found = found.union(hits.select(F.col(id_col), names[F.col("hit.item")].alias(item_id), "hit.score"))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, found as by ``find_leaks``.

    Null and empty texts stay, as do all columns.
    """
    clean = docs
    for searcher, _ in _passes(items, item_id, item_text):
        clean = clean.where(F.size(_found(F.col(text_col), searcher)) == 0)
    return clean


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the score."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))
