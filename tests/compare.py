"""Multiset comparison of Spark results with reference rows."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    names = [d[0] for d in rel.description]
    out = []
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return out


def diff(left, right, limit=5):
    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
