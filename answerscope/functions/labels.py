"""Display labels of upstream citation category keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from answerscope.functions.text import col_, fold, strip

# Category keys shown as one merged label.
INSTITUTION_KEYS = ("institution", "earned institutions")
INSTITUTION_LABEL = "Institutions"
# Words of plain letters with one space between, none of them 'pr'. Most keys are
# such, and ``initcap`` titles them at a fraction of the cost.
PLAIN_WORDS = r"^(?!(?:.* )?[Pp][Rr](?: |$))[A-Za-z]+(?: [A-Za-z]+)*$"


def title_word(word: Column) -> Column:
    """Title-case a word: each run of letters starts upper, continues lower.

    'e-commerce' gives 'E-Commerce' and 'b2b' gives 'B2B' (Spark's ``initcap``
    only capitalises after spaces). 'pr' in any case is written 'PR'.
    """
    pieces = F.regexp_extract_all(word, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    titled = F.array_join(
        F.transform(
            pieces,
            lambda p: F.when(
                p.rlike(r"^\p{L}"),
                F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
            ).otherwise(p),
        ),
        "",
    )
    return F.when(fold(word) == "pr", F.lit("PR")).otherwise(titled)


def category_label(category: str | Column) -> Column:
    """Display label: underscores to spaces, words title-cased, blank to NULL.

    'institution' and 'earned_institutions' become 'Institutions'. Labelling
    a label returns it unchanged.
    """
    v = strip(col_(category))
    spaced = F.replace(v, F.lit("_"), F.lit(" "))
    words = F.split(strip(spaced), r"(?U)\s+")
    label = F.array_join(F.transform(words, title_word), " ")
    return (
        F.when(v.isNull() | (v == ""), F.lit(None).cast("string"))
        .when(fold(spaced).isin(*INSTITUTION_KEYS), F.lit(INSTITUTION_LABEL))
        .when(spaced.rlike(PLAIN_WORDS), F.initcap(spaced))
        .otherwise(label)
    )
