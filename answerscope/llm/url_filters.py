"""Glob rules over URLs, all matched at once by a bit-parallel automaton.

Every glob is a chain of states, one bit each, packed side by side into 64-bit
words. Reading a character shifts all chains by one state and masks out those
that expected another character; a wildcard keeps its state alive meanwhile.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class HostRule:
    """A verdict on a host and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


HOST_RULES = (
    HostRule(ALLOW, "com"),
    HostRule(BLOCK, "example.com", "/en/"),
    HostRule(ALLOW, "www.example.com", "/en/"),
    HostRule(BLOCK, "net", "/es/"),
    HostRule(BLOCK, "net", "/fr/"),
)
# Spam hosts and paths, blocked where no host rule fits.
SPAM_GLOBS = ("*spam*/**", "*-pills.**", "*casino*/**", "**/wp-login.php", "**/affiliate/**")


class ShiftAnd:
    """Matches globs against whole byte strings.

    ``**`` stands for any characters and ``*`` for any but a slash, none included.
    """

    def __init__(self, globs: list[str]):
        starts, ends, steps, loops, at = [], [], [], [], 0
        for glob in globs:
            starts.append(at)
            rest = glob.encode("utf-8")
            while rest:
                if rest.startswith(b"*"):
                    whole = rest.startswith(b"**")
                    loops.append((at, whole))
                    rest = rest[1 + whole:]
                else:
                    at += 1
                    steps.append((at, rest[0]))
                    rest = rest[1:]
            ends.append(at)
            at += 1
        self.words = at // 64 + 1
        self.start = self._mask(starts)
        self.ends = np.array(ends, np.int64)
        self.enter = np.zeros((256, self.words), np.uint64)
        for state, byte in steps:
            self.enter[byte] |= self._mask([state])
        self.stay = np.tile(self._mask([s for s, _ in loops]), (256, 1))
        self.stay[ord("/")] = self._mask([s for s, whole in loops if whole])

    def _mask(self, states: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for s in states:
            mask[s // 64] |= np.uint64(1 << s % 64)
        return mask

    def first_match(self, texts: list[bytes]) -> np.ndarray:
        """Index of the first glob that matches each text, or -1."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        begins = (np.cumsum(lengths) - lengths)[order]
        data = np.frombuffer(b"".join(texts), np.uint8)
        states = np.tile(self.start, (len(texts), 1))
        open_texts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for i, n in enumerate(open_texts):
            read, now = data[begins[:n] + i], states[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:n] = (moved & self.enter[read]) | (now & self.stay[read])
        ended = states[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64) & np.uint64(1)
        found = np.empty(len(texts), np.int64)
        found[order] = np.where(ended.any(axis=1), ended.argmax(axis=1), -1)
        return found


def _first_match(text: Column, rules: list[str], spam: list[str]) -> Column:
    """Index of the first rule or else spam glob that matches; to spam globs an empty path is a slash."""
    @F.pandas_udf("int")
    def match(texts: pd.Series) -> pd.Series:
        encoded = [t.encode("utf-8") for t in texts]
        found = ShiftAnd([*rules, *spam]).first_match(encoded)
        bare = [i for i, t in enumerate(encoded) if found[i] < 0 and len(t) > 1 and b"/" not in t]
        if bare:
            again = ShiftAnd(spam).first_match([encoded[i] + b"/" for i in bare])
            found[bare] = np.where(again >= 0, again + len(rules), -1)
        return pd.Series(found, dtype="int32")

    return match(text)


def judge_urls(pages: DataFrame, rules: tuple[HostRule, ...] = HOST_RULES, spam: tuple[str, ...] = SPAM_GLOBS,
               url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest fitting host rule decides and is named in ``rule``. Where none
    fits, ``rule`` is null and URLs that match a spam glob are blocked. Null
    URLs and those without ``://`` have an empty host and path and are
    allowed. Input columns with the names of results are replaced.
    """
    ranked = sorted(rules, key=lambda r: -len(r.text))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    mark = F.instr(F.col(url_col), "://")
    rest = F.when(mark > 0, F.col(url_col).substr(mark + 3, F.length(url_col))).otherwise(F.lit(""))
    host = F.regexp_extract("__rest", "^[^/?#]*", 0)
    path = F.regexp_extract("__rest", "^[^/?#]*([^?#]*)", 1)
    names = F.array(*[F.lit(r.text) for r in ranked], F.lit(None).cast("string"))
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked], F.lit(ALLOW))
    fits = F.col("__match").between(0, len(ranked) - 1)
    return (
        pages.withColumn("__rest", F.coalesce(rest, F.lit("")))
        .withColumns({"host": F.translate(host, capitals, capitals.lower()), "path": path})
        # The dot before the host lets "*.name" match the name itself.
        .withColumn("__match", _first_match(F.concat(F.lit("."), "host", "path"), [r.glob for r in ranked], list(spam)))
        .withColumns({
            "rule": F.when(fits, names[F.col("__match")]),
            "verdict": F.when(fits, verdicts[F.col("__match")])
            .when(F.col("__match") >= 0, F.lit(BLOCK)).otherwise(F.lit(ALLOW)),
        })
        .drop("__rest", "__match")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL filter allows each crawled page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")).drop("url")
