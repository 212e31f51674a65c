"""Personal data in texts: fixed formats, and boosted trees for their variants.

Addresses and numbers in the exact formats of ``base_spans`` are always found.
Wider patterns propose further, overlapping candidates. Boosted trees judge these
by format and context, and a candidate counts from a threshold on that was set
for precision on texts that the trees were not trained on.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.boosting import BoostedTrees, fit_boosted

KINDS = ("email", "ip", "card", "phone")
# About how many texts training reads, and the precision that a threshold must reach.
TRAINING_TEXTS = 8_000
PRECISION = 0.99

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, as one from the run's start comes first.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT = re.compile("[0-9]")
_GROUP = re.compile("[0-9]++")
_GAP = re.compile("[ ().-]{1,2}")
_COUNTRY = re.compile(r"\+[0-9]+[ .-]*")
_LETTERS = frozenset(_LOCAL[:52])
# Cards have the most digits of all kinds.
MOST_DIGITS = 19
_MAILBOX = re.compile(
    r"(?<!\S)[A-Za-z0-9._%+-]{1,64}+(?: ?[(\[]at[)\]] ?| at | ?@ ?)"
    r"[A-Za-z0-9-]{1,63}+(?:(?: ?[(\[]dot[)\]] ?| dot |\.)[A-Za-z0-9-]{1,63}+)+")
_CUES = tuple(re.compile(p) for p in ("mail|contact", r"\bip\b|host|server|addr", "card|visa|credit|pay", "tel|phone|call|fax|mobil"))


def luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of everything in an exact format, by start and then kind."""
    found: list[tuple[int, int, int]] = []
    done, at = 0, text.find("@")
    while at >= 0:
        local = text[done:at]
        start = done + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end(), 0))
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                found.append((*m.span(), 1))
        for m in _CARD.finditer(text):
            if len(m[0]) >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                found.append((*m.span(), 2))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_digits(m[0])) <= 15:
                    found.append((*m.span(), 3))
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda s: (s[0], s[2]))]


def _numbers(text: str) -> list[tuple[int, int]]:
    """Every row of neighbouring number groups that is long enough for a number and not too long."""
    found: list[tuple[int, int]] = []
    rows: list[tuple[int, int]] = []  # start and digits of the rows that reach the last group
    last = 0
    for m in _GROUP.finditer(text):
        start, end = m.span()
        size = end - start
        rows = [(a, n + size) for a, n in rows if n + size <= MOST_DIGITS] if _GAP.fullmatch(text, last, start) else []
        before = text[start - 1] if start else " "
        if before not in _LETTERS and size <= MOST_DIGITS:
            rows.append((start - (before in "+("), size))
        if text[end:end + 1] not in _LETTERS:
            found += [(a, end) for a, _ in rows if end - a >= 7]
        last = end
    return found


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that the wide patterns propose; they may overlap."""
    found = _numbers(text)
    if "@" in text or "at" in text:
        found += [m.span() for m in _MAILBOX.finditer(text)]
    return found


def features(text: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate."""
    span, before = text[start:end], text[max(0, start - 30):start].lower()
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    return [
        end - start, len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        sum(c.isalpha() for c in span), span.count("."), span.count("-"), span.count(" "), span.count("("),
        span[0] == "+", "@" in span, len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups),
        12 <= len(digits) <= 19 and luhn(digits), before[-1:] in ":=", *(bool(c.search(before)) for c in _CUES),
    ]


def _variants(kind: str, span: str) -> list[str]:
    """The same data as people also write it."""
    if kind == "email":
        return [span.replace("@", " at ").replace(".", " dot "), span.replace("@", " [at] ").replace(".", " [dot] "),
                span.replace("@", " [at] ")]
    if kind == "phone":
        national = _COUNTRY.sub("", span)
        numbers = [span[1:], national] if len(_digits(national)) >= 7 else [span[1:]]
        return [v for n in numbers for v in (n, re.sub("[ ().-]+", ".", n.strip("(")), re.sub("[ ().-]+", "-", n.strip("(")))]
    if kind == "card":
        return [".".join(re.findall(".{1,4}", _digits(span)))]
    return [span]


@dataclass(frozen=True)
class Finder:
    """Boosted trees and a threshold for each kind that could be learned."""

    models: dict[str, tuple[BoostedTrees, float]]

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """Base spans and accepted candidates that touch none of them, by start and kind."""
        kept = base_spans(text)
        proposed = [c for c in candidates(text) if not any(a < c[1] and c[0] < b for a, b, _ in kept)]
        if proposed and self.models:
            x = np.array([features(text, *c) for c in proposed], float)
            judged = [(score, *c, kind) for kind, (model, least) in self.models.items()
                      for score, c in zip((model.logits(x) - least).tolist(), proposed) if score >= 0]
            # Of overlapping candidates the best counts, of equally good ones the longest.
            for _, a, b, kind in sorted(judged, key=lambda j: (-j[0], j[1] - j[2], *j[1:])):
                if not any(a < d and c < b for c, d, _ in kept):
                    kept.append((a, b, kind))
        return sorted(kept, key=lambda s: (s[0], KINDS.index(s[2])))


def _examples(text: str) -> list[list[float]]:
    """Features of candidates in a text, each after the number of its kind or -1."""
    known = base_spans(text)
    rows = []
    for c in candidates(text):
        a, b, kind = next((k for k in known if k[0] < c[1] and c[0] < k[1]), (*c, None))
        if kind == "phone" and c == (a + len(_COUNTRY.match(text, a)[0]), b):
            continue  # a whole number without its country code; the variants have it
        exact = kind == "email" or c == (a, b)
        rows.append([KINDS.index(kind) if kind and exact else -1, *features(text, *c)])
    for a, b, kind in known:
        start = min(a, 30)
        for variant in _variants(kind, text[a:b]):
            end = start + len(variant)
            # Another number follows: what takes in both, or only a part of the first, is no example.
            near = text[a - start:a] + variant + " 2024"
            rows.append([KINDS.index(kind), *features(near, start, end)])
            if kind in ("phone", "card"):
                rows += [[-1, *features(near, *c)] for c in _numbers(near) if c[0] < end < c[1] or start <= c[0] and c[1] < end]
    return rows


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          training_texts: int = TRAINING_TEXTS) -> Finder:
    """Learn from about ``training_texts`` texts, picked by a hash of the id.

    Candidates that are data in an exact format, and the same data written in
    other ways, are examples of its kind; all others, also parts of it, are not. Half
    of the texts set the thresholds. Kinds without enough examples are left out.
    """
    @F.pandas_udf("array<array<double>>")
    def examples(texts: pd.Series) -> pd.Series:
        return pd.Series([[list(map(float, r)) for r in _examples(t or "")] for t in texts])

    rows = max(docs.count(), 1)
    half = F.pmod(F.xxhash64(F.col(id_col), F.lit("half")), F.lit(2))
    found = (
        docs.where(F.pmod(F.xxhash64(id_col), F.lit(rows)) < training_texts)
        .select(half.alias("half"), F.explode(examples(F.col(text_col))).alias("row"))
        .where(F.col("row").isNotNull()).toPandas()
    )
    models: dict[str, tuple[BoostedTrees, float]] = {}
    if len(found):
        data, held = np.array(found["row"].tolist()), found["half"].to_numpy() == 1
        for number, kind in enumerate(KINDS):
            y = (data[:, 0] == number).astype(float)
            if min(y[held].sum(), y[~held].sum()) < 10:
                continue
            model = fit_boosted(data[~held, 1:], y[~held])
            logits = model.logits(data[held, 1:])
            order = np.argsort(-logits, kind="stable")
            precise = np.cumsum(y[held][order]) >= PRECISION * np.arange(1, len(order) + 1)
            if precise.any():
                models[kind] = (model, max(0.0, float(logits[order][np.flatnonzero(precise)[-1]])))
    return Finder(models)


def find_pii(text: Column, finder: Finder) -> Column:
    """Array of (start, end, kind, base) of a text's personal data; a null text has none."""
    @F.pandas_udf("array<struct<start: int, end: int, kind: string, base: boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            base = set(base_spans(t or ""))
            out.append([{"start": a, "end": b, "kind": k, "base": (a, b, k) in base} for a, b, k in finder.spans(t or "")])
        return pd.Series(out)

    return find(text)


def redact(docs: DataFrame, finder: Finder, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in the text replaced by its kind in brackets."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            at, parts = 0, []
            for a, b, kind in finder.spans(text or ""):
                if b > at:
                    parts += [text[at:max(a, at)], f"[{kind}]"]
                    at = b
            out.append(text if text is None else "".join(parts) + text[at:])
        return pd.Series(out, dtype=object)

    return docs.withColumn(text_col, clean(F.col(text_col)))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", find_pii(F.col("text"), train(docs)).alias("found"))
    base = F.filter("found", lambda s: s["base"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[_count(base, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
