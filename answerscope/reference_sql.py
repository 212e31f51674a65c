"""Reference SQL (DuckDB dialect) stating what some jobs return.

A ``<job>.sql`` file beside the operator or plan module that computes the
job holds SQL over the landed tables, registered as views under their own
names. The tests compare the Spark jobs with them at small scale.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("answerscope.operators", "answerscope.plans")


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text, one entry per .sql file of the library."""
    out = {}
    for package in _PACKAGES:
        for item in resources.files(package).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
