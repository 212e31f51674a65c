"""Credentials in texts: random-looking words, sifted by a random forest.

Every long run of key characters that holds a digit, many capitals or an assigned
value is a candidate. The forest removes false finds such as numbers, file names or
checksums. It looks at the candidate's length and character transitions, at how much
of it common words of the corpus cover, and at the neighbouring words and the text's
path. All steps run as Spark expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.session import staged

# About how many labelled finds train the forest.
TRAINING_FINDS = 20_000
# Size of the dictionary: the most common words of the corpus.
DICTIONARY_WORDS = 5_000
# The last of these before a candidate tells what it is.
SECRET_CUES = "pass|secret|token|key|auth|cred|pwd"
OTHER_CUES = "sha|md5|hash|commit|checksum|uuid|version|order|phone|card|mail|://"
# A whole run of key characters with a digit, with sixteen capitals, or assigned as a secret.
KEY = "[A-Za-z0-9+/_-]"
CANDIDATE = (rf"(?<!{KEY})(?={KEY}{{10}})(?:(?={KEY}*[0-9])|(?={KEY}*?[A-Z]{{16}})"
             rf"|(?<=(?i:{SECRET_CUES})[A-Za-z_]{{0,12}}[\"']?[=:][\"']?)){KEY}+")
FEATURES = ["length", "digits", "capitals", "transitions", "distinct", "covered", "cue", "other_cue", "path_cue"]


def common_words(docs: DataFrame, text_col: str = "text", size: int = DICTIONARY_WORDS) -> DataFrame:
    """The dictionary: one row whose ``words`` are the ``size`` most common ones of
    three to twenty letters. Ties go to the first by alphabet."""
    words = docs.select(F.explode(F.regexp_extract_all(
        F.lower(text_col), F.lit("(?<![a-z])[a-z]{3,20}(?![a-z])"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size)
    return top.agg(F.collect_list("word").alias("words"))


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate: ``id_col``, ``word`` (its place from 0), ``found``, ``before`` and ``path``."""
    # Each find of a word comes with the text since the one before it.
    hit = F.flatten(F.transform("words", lambda w, i: F.transform(
        F.regexp_extract_all(w, F.lit(rf"(?s)\G.*?{CANDIDATE}"), F.lit(0)),
        lambda part: F.struct(i.alias("word"), F.regexp_extract(part, CANDIDATE, 0).alias("found"), part.alias("whole")))))
    # The two words before a candidate, and what stands before it in its own word since the last find.
    near = F.transform(hit, lambda h: F.struct(
        h["word"].alias("word"), h["found"].alias("found"),
        F.lower(F.concat_ws(" ", F.slice("words", F.greatest(h["word"] - 1, F.lit(1)), F.least(h["word"], F.lit(2))),
                            F.split_part(h["whole"], h["found"], F.lit(1)))).alias("before")))
    return (
        docs.where(F.col(text_col).rlike("[0-9=:]|[A-Z]{16}"))
        .select(F.col(id_col), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
                F.split(text_col, r"\s+").alias("words"))
        .select(id_col, "path", F.explode(near).alias("hit")).select(id_col, "hit.*", "path")
    )


def with_features(found: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """Add the forest's inputs to candidates. ``words`` is the dictionary; without one, no word is common."""
    size = F.length("found")
    share = lambda pattern: F.regexp_count("found", F.lit(pattern)) / size
    covered = F.lit(0.0)
    if words is not None:
        parts = F.transform(F.regexp_extract_all("found", F.lit("[A-Z]?[a-z]+|[A-Z]+"), F.lit(0)), F.lower)
        # The dictionary is a subquery: computed once and sent to every task.
        covered = F.length(F.array_join(F.array_intersect(parts, words.select("words").scalar()), "")) / size
    last_cue = F.regexp_extract("before", f"(?s).*({SECRET_CUES}|{OTHER_CUES})", 1)
    return found.withColumns({
        "length": size.cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "transitions": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"),
        "distinct": F.size(F.array_distinct(F.split("found", ""))) / size,
        "covered": covered,
        "cue": last_cue.rlike(SECRET_CUES).cast("double"),
        "other_cue": last_cue.rlike(OTHER_CUES).cast("double"),
        "path_cue": F.col("path").rlike("test|example|doc").cast("double"),
    })


def training_variants(findings: DataFrame) -> DataFrame:
    """Labelled finds, and what they imply.

    A secret stays one without its context, and keys of its format can be half as
    long. In its context it may as well be all letters. But a checksum is written like a hexadecimal key, so the same characters
    introduced as a checksum are none.
    """
    find = lambda found, before, label: F.struct(
        found.alias("found"), F.lit(before).alias("before") if isinstance(before, str) else before.alias("before"), label.alias("label"))
    found, before, label = F.col("found"), F.col("before"), F.col("label").cast("int")
    half = F.substring(found, F.lit(1), F.greatest(F.lit(10), (F.length(found) / 2).cast("int")))
    same = F.array(find(found, before, label), find(found, "", label))
    halves = F.array(find(half, before, label), find(half, "", label))
    letters = F.array(*[find(F.translate(key, "0123456789", "ghijklmnop"), before, label) for key in (found, half)])
    checksums = F.array(find(found, "sha256: ", F.lit(0)), find(half, "uuid=", F.lit(0)))
    more = F.when(label == 1, F.concat(same, halves, letters, F.when(found.rlike("^[0-9A-Fa-f-]+$"), checksums).otherwise(F.slice(checksums, 1, 0))))
    return findings.select("path", F.explode(F.coalesce(more, same)).alias("f")).select("f.*", "path")


def fit_forest(findings: DataFrame, training_finds: int = TRAINING_FINDS,
               words: DataFrame | None = None) -> RandomForestClassificationModel | None:
    """Learn from labelled finds: columns ``found``, ``before``, ``path`` and ``label`` (1: a secret).

    A hash picks about ``training_finds`` of them; both labels weigh the same.
    ``words`` is the dictionary. None if one of the labels is missing.
    """
    findings = findings.where("label is not null")
    rows = max(findings.count(), 1)
    picked = findings.where(F.pmod(F.xxhash64("found", "before"), F.lit(rows)) < training_finds)
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        with_features(training_variants(picked), words)).select(
        "features", F.col("label").cast("double").alias("label")).persist()
    try:
        if picked.select("label").distinct().count() < 2:
            return None
        sizes = {r["label"]: r["count"] for r in data.groupBy("label").count().collect()}
        weight = F.when(F.col("label") == 1, 1 / sizes[1.0]).otherwise(1 / sizes[0.0]) * sum(sizes.values())
        return RandomForestClassifier(numTrees=20, maxDepth=6, seed=1, weightCol="weight").fit(data.withColumn("weight", weight))
    finally:
        data.unpersist()


def scan_secrets(docs: DataFrame, forest: RandomForestClassificationModel | None, id_col: str = "doc_id",
                 text_col: str = "text", path_col: str = "source", words: DataFrame | None = None) -> DataFrame:
    """One row per secret: ``id_col``, ``word`` (its place from 0), ``found`` and ``score`` from 0.5 to 1.

    Null and empty texts hold none, a null path counts as empty. Without a
    forest all candidates are returned with score 1. Repeated rows give
    repeated results. Other columns are ignored. ``words`` is the dictionary that
    the forest was trained with.
    """
    found = candidates(docs, id_col, text_col, path_col)
    if forest is None:
        return found.select(id_col, "word", "found", F.lit(1.0).alias("score"))
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(found, words))
    return (
        forest.transform(ready).withColumn("score", vector_to_array("probability")[1])
        .where("score >= 0.5").select(id_col, "word", "found", "score")
    )


def known_format(found: Column, before: Column) -> Column:
    """Label of finds whose format settles it: 1 for issued or assigned keys, 0 for plain names and numbers."""
    issued = found.rlike("^(AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{24,})$")
    assigned = before.rlike(f"({SECRET_CUES})[a-z_]*[\"']? ?[=:] ?[\"']?$") & found.rlike("[A-Za-z]")
    plain = found.rlike("^[0-9/_+-]+$|^[A-Za-z]+$|^[A-Za-z]+[-_/]?[0-9]{1,4}$") | before.rlike("@|://")
    return F.when(issued | assigned, 1).when(plain, 0)


def word_names(docs: DataFrame) -> DataFrame:
    """Finds that are no secrets: names such as ``some-file-name-12``, made of neighbouring words of each text."""
    three = F.regexp_extract(F.lower("text"), "(?<![a-z])[a-z]{3,20} [a-z]{3,20} [a-z]{3,20}(?![a-z])", 0)
    number = F.pmod(F.xxhash64("text"), F.lit(100)).cast("string")
    return docs.select(F.concat_ws("-", F.replace(three, F.lit(" "), F.lit("-")), number).alias("found"), F.lit("").alias("before"),
                       F.lit("").alias("path"), F.lit(0).alias("label")).where(F.length("found") >= 10)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, by a forest trained on the finds of settled format."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    words = staged(common_words(docs), "common-words")
    labelled = candidates(docs).withColumn("label", known_format(F.col("found"), F.col("before")))
    findings = labelled.select("found", "before", "path", "label").unionByName(word_names(docs))
    return scan_secrets(docs, fit_forest(findings, words=words), words=words)
