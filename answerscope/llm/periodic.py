"""Periodic runs: stretches of a text that repeat the same words over and over.

A run of period q holds at least ``LEAST_EXPONENT`` periods. To find it, take the
power of two m with q < m <= 2q. Some block of m words that starts at a multiple
of m lies inside the run, and so does its next or its previous occurrence, exactly
q words away. So each such dyadic block only asks for its nearest occurrences in
the windows of m words beside it: they form an arithmetic progression, and its
difference is the only candidate period.

The occurrences of a block are an interval of the suffix array. A wavelet tree over
the array answers all queries of a chunk of documents at once: the nearest larger
and smaller position in an interval (range successor and predecessor).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_EXPONENT = 4  # at least 4, or a block may lie too close to both ends of a run
LEAST_WORDS = 6
# Words whose suffixes are sorted together.
CHUNK = 1 << 19


class WaveletTree:
    """Order statistics over intervals of an array of whole numbers."""

    def __init__(self, values: np.ndarray):
        self.bits = range(int(values.max(initial=0)).bit_length() - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            one = (values >> bit) & 1 == 1
            self.zeros.append(np.r_[0, np.cumsum(~one)].astype(np.int32))
            values = np.r_[values[~one], values[one]]

    def smaller(self, lo: np.ndarray, hi: np.ndarray, x: np.ndarray) -> np.ndarray:
        """How many values of each interval [lo, hi) are smaller than x."""
        count = np.zeros(len(lo), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            one, a, b = (x >> bit) & 1 == 1, zeros[lo], zeros[hi]
            count += np.where(one, b - a, 0)
            lo, hi = np.where(one, zeros[-1] + lo - a, a), np.where(one, zeros[-1] + hi - b, b)
        return count

    def at_rank(self, lo: np.ndarray, hi: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of each interval [lo, hi) that has ``rank`` smaller ones."""
        value = np.zeros(len(lo), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            a, b = zeros[lo], zeros[hi]
            one = rank >= b - a
            value += one.astype(np.int64) << bit
            rank = np.where(one, rank - (b - a), rank)
            lo, hi = np.where(one, zeros[-1] + lo - a, a), np.where(one, zeros[-1] + hi - b, b)
        return value


def _suffix_blocks(symbols: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """Suffix array, and (m, start, lo, hi) of all dyadic blocks that occur more than once.

    ``left`` counts the words of the document from each position on. Prefix doubling
    orders the suffixes by their first m words; only those still tied are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    keys = symbols[order]
    rank = np.empty(n, np.int64)
    at, slot, blocks, m = order, np.arange(n), [], 1
    while True:
        begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        size = np.diff(np.r_[begins, len(keys)])
        first = np.repeat(slot[begins], size)
        rank[at] = first
        tied = np.repeat(size, size) > 1
        at, first, size = at[tied], first[tied], np.repeat(size, size)[tied]
        if m > 1:
            block = (at % m == 0) & (left[at] >= m)
            blocks.append((m, at[block], first[block], (first + size)[block]))
        if not len(at) or LEAST_EXPONENT * m > left.max():
            return order, blocks
        after = np.where(left[at] > m, rank[np.minimum(at + m, n - 1)] + 1, 0)
        keys = first * (n + 1) + after
        moved = np.argsort(keys, kind="stable")
        # Groups keep their slots of the suffix array, in which their members now change places.
        keys, at, slot = keys[moved], at[moved], first + _places(first)
        order[slot] = at
        m *= 2


def _places(groups: np.ndarray) -> np.ndarray:
    """Place of each element within its group of equal neighbours."""
    new = np.r_[True, groups[1:] != groups[:-1]][:len(groups)]
    return np.arange(len(groups)) - np.flatnonzero(new)[np.cumsum(new) - 1]


def _matching(symbols: np.ndarray, start: np.ndarray, step: int, period: np.ndarray, most: int) -> np.ndarray:
    """From each start on, how many words, up to ``most``, equal the one a period later."""
    at = start[:, None] + step * np.arange(most)
    later = at + period[:, None]
    inside = (at >= 0) & (later < len(symbols))
    same = inside & (symbols[np.where(inside, at, 0)] == symbols[np.where(inside, later, 0)])
    return np.where(same.all(axis=1), most, same.argmin(axis=1))


def runs_of(symbols: np.ndarray, place: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    Equal words of one document have equal ``symbols``, words of two documents never.
    ``place`` and ``left`` count the words of the document before and from each word on.
    """
    order, blocks = _suffix_blocks(symbols, left)
    tree = WaveletTree(place[order])
    found = [np.zeros((0, 3), np.int64)]
    for m, start, lo, hi in blocks:
        here = place[start]
        rank = tree.smaller(lo, hi, here)
        begins, periods = [], []
        for neighbour, known in ((rank + 1, lo + rank + 1 < hi), (rank - 1, rank > 0)):
            distance = tree.at_rank(lo[known], hi[known], neighbour[known]) - here[known]
            near = (np.abs(distance) >= m // 2) & (np.abs(distance) < m)
            begins.append(start[known][near] + np.minimum(distance[near], 0))
            periods.append(np.abs(distance[near]))
        begin, period = np.concatenate(begins), np.concatenate(periods)
        if not len(begin):
            continue
        # The blocks of a run touch each other: join them, then look less than a block further on both sides.
        by = np.lexsort((begin, period))
        begin, period = begin[by], period[by]
        new = np.flatnonzero(np.r_[True, (period[1:] != period[:-1]) | (begin[1:] > begin[:-1] + m)])
        first, last, period = begin[new], begin[np.r_[new[1:], len(begin)] - 1] + m, period[new]
        first = first - _matching(symbols, first - 1, -1, period, m)
        last = last + _matching(symbols, last, 1, period, m)
        length = last + period - first
        long = length >= np.maximum(LEAST_WORDS, LEAST_EXPONENT * period)
        found.append(np.stack([first, length, period], axis=1)[long])
    return np.unique(np.concatenate(found), axis=0)


def _chunk_runs(words: list[list[bytes]]) -> list[np.ndarray]:
    """Runs of each document of a chunk."""
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes)
    if not ends[-1]:
        return [np.zeros((0, 3), np.int64)] * len(words)
    spelled = np.empty(ends[-1], object)
    spelled[:] = [word for of in words for word in of]
    doc = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
    symbols = doc * (ends[-1] + 1) + pd.factorize(spelled)[0]
    runs = runs_of(symbols, place, np.repeat(sizes, sizes) - place)
    cuts = np.searchsorted(runs[:, 0], ends)
    return [part - [begin, 0, 0] for part, begin in zip(np.split(runs, cuts[:-1]), ends - sizes)]


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words without those that repeat a run's first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    keep = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return b" ".join([words[i] for i in keep.tolist()] if len(runs) else words).decode()


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids: list[pa.Scalar] = []
    words: list[list[bytes]] = []
    size = 0

    def searched() -> pa.RecordBatch:
        runs = _chunk_runs(words)
        starts, lengths, periods = np.concatenate(runs).T
        offsets = pa.array(np.r_[0, np.cumsum([len(r) for r in runs])].astype(np.int32))
        fields = pa.StructArray.from_arrays(list(map(pa.array, (starts, lengths, periods))), ["start", "length", "period"])
        return pa.RecordBatch.from_pydict({
            "id": pa.array(ids, pa.int64()), "n_words": pa.array(list(map(len, words)), pa.int64()),
            "runs": pa.ListArray.from_arrays(offsets, fields), "collapsed": pa.array(map(_collapsed, words, runs), pa.string()),
        })

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc)
            words.append((text.as_py() or "").encode("utf-8").split())  # on bytes: ASCII white space only
            size += len(words[-1])
            if size >= CHUNK:
                yield searched()
                ids, words, size = [], [], 0
    if ids:
        yield searched()


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``runs`` (start, length, period) and ``collapsed`` of every row.

    A run is a stretch of consecutive words in which words a period apart are equal,
    at least ``LEAST_WORDS`` words and ``LEAST_EXPONENT`` periods long, that no
    neighbouring word extends. Its period is the smallest one. Words count from 0, and runs go by start,
    then period. ``collapsed`` is the text without words that repeat the first period
    of a run, joined by one space. A null text is empty and has no runs. Ids are whole
    numbers or null; repeated rows give repeated results. Other columns are ignored.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _search, "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    ).withColumnRenamed("id", id_col)
