"""Column expressions for text: trimming, folding, blanks and dates.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters trimmed from text ends: the 29 code points
# Python's str.isspace() accepts (tab through carriage return, the four
# information separators, space, next line, no-break space, ogham space,
# the en quad through hair space block, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included
    (Spark's ``trim`` alone removes only spaces)."""
    return F.trim(col_(c), F.lit(WHITESPACE))


def fold(c: str | Column) -> Column:
    """Case fold. ``lower(upper(x))`` also equates ``ß`` with ``ss``."""
    return F.lower(F.upper(col_(c)))


def fold_key(c: str | Column) -> Column:
    """Trimmed, case-folded comparison key."""
    return fold(strip(c))


def host_rule_key(c: str | Column) -> Column:
    """Trimmed, case-folded key without trailing dots, for host rules."""
    return F.regexp_replace(fold_key(c), r"\.+$", "")


def is_blank(c: str | Column) -> Column:
    """NULL, empty or only white space."""
    c = col_(c)
    return c.isNull() | (strip(c) == "")


def blank_to_null(c: str | Column) -> Column:
    """Trimmed value, or NULL when blank."""
    t = strip(c)
    return F.when(t != "", t)


def empty_to_null(c: str | Column) -> Column:
    """The value unchanged, or NULL when it is the empty string."""
    c = col_(c)
    return F.when(c != "", c)


def nonempty(c: str | Column) -> Column:
    """True when the value is a string of at least one character."""
    c = col_(c)
    return c.isNotNull() & (F.length(c) > 0)


def iso_day(c: str | Column) -> Column:
    """Date from the first ten characters of an ISO text; NULL stays NULL.

    Malformed text also gives NULL; use :func:`strict_iso_day` where a bad
    date must stop the job.
    """
    return F.try_to_date(F.substring(col_(c), 1, 10), "yyyy-MM-dd")


def strict_iso_day(c: str | Column, what: str = "date") -> Column:
    """Like :func:`iso_day` but raises on text that is not an ISO date."""
    c = col_(c)
    parsed = iso_day(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {what}: "), c)),
    ).otherwise(parsed)


def pipe_join(arr: str | Column) -> Column:
    """Entries joined by '|', NULL entries skipped; NULL when nothing remains."""
    joined = F.array_join(col_(arr), "|")
    return F.when(joined != "", joined)


def ref_names(arr: str | Column) -> Column:
    """Names of a list of references that are neither NULL nor empty."""
    return F.filter(
        F.transform(col_(arr), lambda r: r["name"]),
        lambda n: n.isNotNull() & (F.length(n) > 0),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    A lambda over a one-element array binds the value, so a body that reads
    it many times neither repeats its work nor grows the generated code when
    the optimizer inlines the expression into a filter or an aggregate.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
