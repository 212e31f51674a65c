"""Brand visibility analytics over AI-assistant answers, built on Spark.

The package turns landed answer, report and citation tables into a star
schema: a daily score cube of the leading brands, a one-row-per-citation fact
enriched with domain, category, ownership and social author, a prompt
snapshot and five shared slicer dimensions. Every operator is a
``DataFrame -> DataFrame`` transformation so that Catalyst plans, prunes and
distributes the work; jobs in :mod:`answerscope.plans` compose them and
publish results.
"""

from answerscope.settings import RunSettings

__all__ = ["RunSettings"]
