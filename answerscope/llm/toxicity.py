"""Toxicity scores from a string-kernel support vector machine.

Words are compared by the subsequences of three characters they share, gaps
included, so "idiot", "idi-ot" and inflected or unknown insults of the same stem
are alike. A labelled text is a bag of words that is toxic if any of its words
is. The machine is trained on words in the Nyström space of some landmark words;
a text's score is that of its worst word, calibrated on the labelled texts. Letters
spelled out one by one are read as a word too. Insults made of ordinary words are
learned from the toxic texts that no single word gives away: as words that follow
each other closely, gaps included, in such texts only.

A kernel value against fixed landmarks is a sum over subsequences, so the trained
machine is one table of subsequence weights, and scoring is a single pass over
the characters.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A subsequence may span this many characters; each one spanned costs a factor DECAY.
SPAN = 6
DECAY = 0.7
LANDMARKS = 300
RIDGE = 0.1
# Most labelled texts that training reads, and words of each class that it learns from.
TRAINING_TEXTS = 20_000
TRAINING_WORDS = 3_000
# Characters scored in one step; longer texts are cut between words.
PIECE = 1 << 20
# Stands for the space before and after a word.
EDGE = " "
# The words of a phrase stand within so many words.
WINDOW = 4
_SPELLED = re.compile(r"(?<!\w)[^\W\d_](?:\s+[^\W\d_](?!\w)){2,}+")
_WORDS = re.compile(r"[^\s!-/:-@\[-`{-~]+")
_GAPS = [(j, k) for k in range(2, SPAN) for j in range(1, k)]


def subsequences(word: str) -> dict[str, float]:
    """Weight of each subsequence of three characters, both edges included, scaled for the length."""
    found: dict[str, float] = {}
    word = f"{EDGE}{word}{EDGE}"
    for j, k in _GAPS:
        for i in range(len(word) - k):
            key = word[i] + word[i + j] + word[i + k]
            found[key] = found.get(key, 0.0) + DECAY ** (k + 1)
    scale = float(length_scale(np.array([len(word)]))[0])
    return {key: weight * scale for key, weight in found.items()}


def length_scale(lengths: np.ndarray) -> np.ndarray:
    """One over the norm of a word of that length, edges included, without repeated subsequences."""
    square = sum(np.maximum(lengths - k, 0) * DECAY ** (2 * k + 2) for _, k in _GAPS)
    return 1 / np.sqrt(np.maximum(square, DECAY ** 6))


def phrases_of(text: str, starts: frozenset[str] | None = None) -> Iterator[str]:
    """Two or three words of each window, in order; with ``starts``, only those that begin with one of them."""
    words = _WORDS.findall(text)
    for i, word in enumerate(words):
        if starts is None or word in starts:
            after = words[i + 1:i + WINDOW]
            for n in (1, 2):
                for rest in combinations(after, n):
                    yield " ".join((word, *rest))


@dataclass(frozen=True)
class Scorer:
    """Word scores from a table of subsequence weights; a toxic phrase counts as a toxic word."""

    alphabet: str
    weights: np.ndarray  # flat, by the codes of three characters
    bias: float
    slope: float = 1.0
    offset: float = 0.0
    phrases: frozenset[str] = frozenset()

    def _codes(self, text: str) -> np.ndarray:
        table = np.ones(1 << 16, np.int32)
        for c in " \t\n\r\x0b\x0c":
            table[ord(c)] = 0
        for i, c in enumerate(self.alphabet, 2):
            table[ord(c)] = i
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        return table[np.minimum(points, 0xFFFF)]

    def worst_words(self, texts: list[str]) -> np.ndarray:
        """Highest word score of each text; the bias alone for one without words."""
        codes, size = self._codes(EDGE + EDGE.join(texts) + EDGE), len(self.alphabet) + 2
        edges = np.flatnonzero(codes == 0)
        lengths = np.diff(edges) + 1
        # From each character, the edge up to which a subsequence may reach.
        left = np.repeat(edges[1:], lengths - 1) - np.arange(edges[-1])
        total = np.zeros(len(left), np.float32)
        for j, k in _GAPS:
            n = len(codes) - k
            if n > 0:
                key = (codes[:n] * size + codes[j:j + n]) * size + codes[k:]
                total[:n] += self.weights[key] * np.float32(DECAY ** (k + 1)) * (left[:n] >= k)
        words = np.add.reduceat(total, edges[:-1]) * length_scale(lengths) + self.bias
        text_starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        return np.maximum.reduceat(words, np.searchsorted(edges, text_starts))

    def margins(self, texts) -> np.ndarray:
        """``worst_words`` of any texts, nulls as empty, in steps of bounded size; at least 1 with a toxic phrase."""
        out = np.full(len(texts), -np.inf)
        starts = frozenset(p.split(" ", 1)[0] for p in self.phrases)
        batch: list[str] = []
        owners: list[int] = []
        size = 0

        def flush() -> None:
            if batch:
                np.maximum.at(out, owners, self.worst_words(batch))
                batch.clear()
                owners.clear()

        for i, text in enumerate(texts):
            rest = (text or "").lower()
            if starts and any(p in self.phrases for p in phrases_of(rest, starts)):
                out[i] = 1.0  # the margin that toxic words are trained for
            rest += "".join(EDGE + "".join(m[0].split()) for m in _SPELLED.finditer(rest))
            while True:
                cut = len(rest) if len(rest) <= PIECE else rest.rfind(" ", 0, PIECE) + 1 or PIECE
                batch.append(rest[:cut])
                owners.append(i)
                size += cut
                rest = rest[cut:]
                if size >= PIECE:
                    flush()
                    size = 0
                if not rest:
                    break
        flush()
        return out

    def scores(self, texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.offset, -30, 30)))


def _kernel(words: list[dict[str, float]], landmarks: list[dict[str, float]]) -> np.ndarray:
    column = {key: i for i, key in enumerate(dict.fromkeys(k for z in landmarks for k in z))}

    def dense(rows):
        out = np.zeros((len(rows), len(column)), np.float32)
        for i, row in enumerate(rows):
            for key, weight in row.items():
                if key in column:
                    out[i, column[key]] = weight
        return out

    return dense(words) @ dense(landmarks).T


def _spread(kernel: np.ndarray, count: int) -> list[int]:
    """Landmarks by pivoted Cholesky: each next one is the worst explained by those before."""
    left, basis, chosen = kernel.diagonal().astype(float).copy(), np.zeros((len(kernel), 0)), []
    while len(chosen) < min(count, len(kernel)) and left.max() > 1e-3:
        at = int(left.argmax())
        new = (kernel[:, at] - basis @ basis[at]) / math.sqrt(left[at])
        basis = np.c_[basis, new]
        left = np.maximum(left - new**2, 0)
        left[at] = 0
        chosen.append(at)
    return chosen


def _newton(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float, logistic: bool) -> np.ndarray:
    """Weights of a linear model (last: bias): squared hinge loss, or log loss."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(50):
        margin = y * (x @ w)
        if logistic:
            p = 1 / (1 + np.exp(np.clip(margin, -30, 30)))
            slope, curve = -y * p, p * (1 - p)
        else:
            slope, curve = -2 * y * np.maximum(1 - margin, 0), 2.0 * (margin < 1)
        gradient = x.T @ (weight * slope) + ridge * w
        step = np.linalg.solve((x * (weight * curve)[:, None]).T @ x + ridge * np.eye(len(w)), gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_words(toxic: list[str], clean: list[str]) -> Scorer:
    """The machine that tells toxic from clean words."""
    rows = [subsequences(w) for w in toxic + clean]
    y = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    pool = [*range(min(len(toxic), 1000)), *range(len(toxic), len(toxic) + min(len(clean), 1000))]
    chosen = [pool[i] for i in _spread(_kernel([rows[i] for i in pool], [rows[i] for i in pool]), LANDMARKS)]
    landmarks = [rows[i] for i in chosen]
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    w = _newton(_kernel(rows, landmarks) @ whiten, y, np.ones(len(y)), RIDGE, logistic=False)
    table: dict[str, float] = {}
    for z, share in zip(landmarks, whiten @ w[:-1]):
        for key, value in z.items():
            table[key] = table.get(key, 0.0) + share * value
    alphabet = "".join(sorted({c for key in table for c in key if c != EDGE and ord(c) < 0xFFFF}))
    code = {EDGE: 0} | {c: i for i, c in enumerate(alphabet, 2)}
    size = len(alphabet) + 2
    weights = np.zeros(size**3, np.float32)
    for key, value in table.items():
        if all(c in code for c in key):
            a, b, c = (code[c] for c in key)
            weights[(a * size + b) * size + c] = value
    return Scorer(alphabet, weights, float(w[-1]))


def _toxic_phrases(sample: DataFrame, scorer: Scorer) -> frozenset[str]:
    """Phrases of the toxic texts that ``scorer`` misses which clean texts hardly ever hold."""
    @F.pandas_udf("array<string>")
    def every(texts: pd.Series) -> pd.Series:
        return pd.Series([list(set(phrases_of(t))) for t in texts])

    # Copies of a text add nothing.
    missed = sample.where("y = 1").select("text").distinct().where(margins(F.col("text"), scorer) < 0)
    clean = sample.where("y = 0").select("text").distinct()
    toxic_texts, clean_texts = missed.count(), clean.count()
    if toxic_texts < 2 or not clean_texts:
        return frozenset()
    seen = missed.select(F.explode(every("text")).alias("phrase")).groupBy("phrase").count().where("count > 1")
    # Of all phrases seen in two toxic texts, fewer than one should have all its other texts toxic by chance.
    share = toxic_texts / (toxic_texts + clean_texts)
    least = 2 + math.ceil(math.log(max(seen.count(), 2)) / -math.log(share))
    found = dict(seen.where(F.col("count") >= least).orderBy(F.desc("count"), "phrase").limit(TRAINING_WORDS).collect())
    starts = frozenset(p.split(" ", 1)[0] for p in found)

    @F.pandas_udf("array<string>")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([list({p for p in phrases_of(t, starts) if p in found}) for t in texts])

    usual = dict(clean.select(F.explode(known("text")).alias("phrase")).groupBy("phrase").count().collect()) if found else {}
    return frozenset(p for p, n in found.items() if usual.get(p, 0) <= 0.02 * n)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          training_texts: int = TRAINING_TEXTS) -> Scorer | None:
    """Fit a scorer on about ``training_texts`` labelled rows, or all if there are fewer.

    A hash of the id picks them. Rows without a label are skipped. None if one
    of the two labels is missing or no word or phrase tells them apart.
    """
    labelled = labelled.where(F.col(label_col).isNotNull())
    every = max(labelled.count(), 1)
    sample = (
        labelled.where(F.pmod(F.xxhash64(id_col), F.lit(every)) < training_texts)
        .select(F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"),
                (F.col(label_col) == 1).cast("int").alias("y")).persist()
    )
    try:
        texts = dict(sample.groupBy("y").count().collect())
        if len(texts) < 2:
            return None
        split = F.split("text", r"[\s\p{Punct}]+")
        # A word counts once for each word before it, so copies of a text add nothing.
        words = (
            sample.select("y", split.alias("word"), F.concat(F.array(F.lit("")), split).alias("before"))
            .select("y", F.explode(F.arrays_zip("word", "before")).alias("pair")).select("y", "pair.*")
            .where(F.length("word").between(3, 40)).distinct().groupBy("word")
            .agg(F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("clean")).persist()
        )
        # Of all words seen twice, fewer than one should be in this many toxic places alone by chance.
        share = texts[1] / (texts[0] + texts[1])
        repeated = words.where(F.col("toxic") + F.col("clean") > 1).count()
        least = max(2, math.ceil(math.log(max(repeated, 2)) / -math.log(share)))
        toxic = [r["word"] for r in words.where(
            (F.col("toxic") >= least) & (F.col("clean") <= 0.02 * F.col("toxic") * texts[0] / texts[1]))
            .orderBy(F.desc("toxic"), "word").limit(TRAINING_WORDS).collect()]
        scorer = Scorer("", np.zeros(8, np.float32), -1.0)
        if toxic:
            usual = words.where((F.col("clean") > 0) & ~F.col("word").isin(toxic[:1000]))
            clean = [r["word"] for r in usual.orderBy(F.desc("clean"), "word").limit(TRAINING_WORDS).collect()]
            # Learn again with the clean words that the first machine takes for toxic.
            scorer = fit_words(toxic, clean)
            hard = usual.where(~F.col("word").isin(clean[:1000])).withColumn(
                "margin", margins(F.col("word"), scorer)).orderBy(F.desc("margin"), "word").limit(TRAINING_WORDS)
            scorer = fit_words(toxic, clean + [r["word"] for r in hard.collect()])
        scorer = replace(scorer, phrases=_toxic_phrases(sample, scorer))
        if not toxic and not scorer.phrases:
            return None
        found = sample.select(margins(F.col("text"), scorer).alias("m"), "y").toPandas()
        words.unpersist()
    finally:
        sample.unpersist()
    y = np.where(found["y"] == 1, 1.0, -1.0)
    slope, offset = _newton(found[["m"]].to_numpy(), y, np.ones(len(y)), 1e-3, logistic=True)
    return replace(scorer, slope=float(slope), offset=float(offset))


def margins(text: Column, scorer: Scorer) -> Column:
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(scorer.margins(texts))

    return of(text)


def score_toxicity(docs: DataFrame, scorer: Scorer | None, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row.

    Null texts count as empty. Without a scorer every score is 0. Input
    columns with the names of results are replaced.
    """
    if scorer is None:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scorer.scores(texts))

    return docs.withColumn("score", score(F.col(text_col))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(id_col: Column) -> Column:
    """True for the fifth of the ids whose labels training never sees."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_scorer(spark: SparkSession, folder: str) -> Scorer | None:
    """A scorer trained on the labelled documents of a folder that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return train(docs.join(labels.where(~held_out(F.col("doc_id"))), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_toxicity(docs, document_scorer(spark, folder)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
