"""The citation fact: one enriched row per cited URL of each answer.

All per-row work (URL parts, labels, ownership) is built-in expressions, and
every rule table (public suffixes, owned hosts, overrides, regions) is a
size-checked broadcast, so enrichment adds no shuffle even when a few hosts
dominate the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerscope.functions.joins import bounded_broadcast, computed_once
from answerscope.functions.labels import category_label
from answerscope.functions.text import (
    col_,
    empty_to_null,
    host_rule_key,
    nonempty,
    pipe_join,
    strip,
)
from answerscope.functions.urls import url_host, url_path
from answerscope.operators.authors import with_parsed_author
from answerscope.operators.geography import with_region

FACT_COLUMNS = [
    "date", "topic", "platform", "category", "mentioned", "url", "hostname", "domain",
    "path", "author", "prompt", "tags", "country", "region",
]
OWNED = "Owned"


def explode_citations(scanned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per citation: detail entries when present, else the bare URL
    strings (NULL entries skipped), with answer fields repeated.

    A single ``posexplode`` over a unified list keeps the step narrow;
    ``pos`` is the entry's index in its list. ``keep`` names further answer
    columns to repeat.
    """
    details = F.col("citation_details")
    from_details = F.transform(
        details,
        lambda d: F.struct(
            d["url"].alias("url"), d["hostname"].alias("hostname"), d["path"].alias("path"),
            d["citation_category"].alias("category"), F.lit("details").alias("source"),
        ),
    )
    from_urls = F.transform(
        F.col("citations"),
        lambda u: F.struct(
            u.alias("url"), F.lit(None).cast("string").alias("hostname"),
            F.lit(None).cast("string").alias("path"), F.lit(None).cast("string").alias("category"),
            F.lit("citations").alias("source"),
        ),
    )
    items = F.when(F.size(details) > 0, from_details).otherwise(from_urls)
    rows = scanned.select(
        "answer_id", "market", "date", "topic", "platform", "country",
        empty_to_null("prompt").alias("prompt"),
        pipe_join("tags").alias("tags"),
        pipe_join("mentions").alias("mentioned"),
        *keep,
        F.posexplode(items).alias("pos", "_c"),
    )
    rows = rows.where((F.col("_c.source") == "details") | F.col("_c.url").isNotNull())
    return rows.select(
        "answer_id", F.col("pos").cast("int").alias("pos"), F.col("_c.source").alias("source"),
        "market", "date", "topic", "platform", F.col("_c.category").alias("category"), "mentioned",
        F.col("_c.url").alias("url"), F.col("_c.hostname").alias("hostname"), F.col("_c.path").alias("path"),
        "prompt", "tags", "country", *keep,
    )


def with_hosts(exploded: DataFrame) -> DataFrame:
    """Resolve hostname and path: a supplied non-empty hostname is kept as
    given, else the URL host; detail rows keep their path, bare URLs get the
    URL path."""
    hostname = F.when(nonempty("hostname"), F.col("hostname")).otherwise(url_host("url"))
    path = F.when(F.col("source") == "details", F.col("path")).otherwise(url_path("url"))
    return exploded.withColumn("hostname", hostname).withColumn("path", path)


# ---------------------------------------------------------------- suffixes

def suffix_probe(suffix_rules: DataFrame) -> DataFrame:
    """Rules keyed by the suffix text they test.

    ``s``: a suffix such as 'co.uk'. ``is_rule``: a plain rule for it.
    ``is_exception``: an exception rule '!s'. ``has_wildcard``: a rule '*.s',
    so any one label in front of ``s`` is a public suffix.
    """
    rule = F.lower(strip("rule"))
    rules = suffix_rules.select(rule.alias("rule")).where(
        (F.col("rule") != "") & ~F.col("rule").startswith("//")
    )
    s = (
        F.when(F.col("rule").startswith("!"), F.substring("rule", 2, 1 << 30))
        .when(F.col("rule").startswith("*."), F.substring("rule", 3, 1 << 30))
        .otherwise(F.col("rule"))
    )
    return rules.select(
        s.alias("s"),
        (~F.col("rule").startswith("!") & ~F.col("rule").startswith("*.")).alias("is_rule"),
        F.col("rule").startswith("!").alias("is_exception"),
        F.col("rule").startswith("*.").alias("has_wildcard"),
    ).groupBy("s").agg(
        F.bool_or("is_rule").alias("is_rule"),
        F.bool_or("is_exception").alias("is_exception"),
        F.bool_or("has_wildcard").alias("has_wildcard"),
    )


# Groups that the suffix rules are dealt into, so that a lookup reads a few entries.
SUFFIX_GROUPS = 4096


def _suffix_group(suffix: Column) -> Column:
    return F.pmod(F.xxhash64(suffix), F.lit(SUFFIX_GROUPS)).cast("int")


def suffix_lookup(suffix_rules: DataFrame) -> Column:
    """The rule table as one value: an array of small maps from suffix text to rule flags.

    It is an uncorrelated scalar subquery: computed once per query from the
    rule table and shipped to every task, so a lookup adds no join and no
    shuffle. Spark searches a map entry by entry; the hash groups keep each map
    short, also for the ten thousand rules of the public suffix list.
    """
    probe = suffix_probe(suffix_rules)
    entry = F.struct("s", F.struct("is_rule", "is_exception", "has_wildcard").alias("flags"))
    filled = probe.groupBy(_suffix_group(F.col("s")).alias("g")).agg(F.collect_list(entry).alias("entries"))
    every = probe.sparkSession.range(SUFFIX_GROUPS).select(F.col("id").cast("int").alias("g"))
    groups = F.array_sort(F.collect_list(F.struct("g", "entries")))
    return every.join(filled, "g", "left").agg(
        F.transform(groups, lambda x: F.map_from_entries(x["entries"])).alias("rules")).scalar()


def suffix_depth(suffix_rules: DataFrame) -> int:
    """Most labels that a rule of the table covers."""
    labels = F.size(F.split("s", r"\.")) + F.col("has_wildcard").cast("int")
    return suffix_probe(suffix_rules).agg(F.max(labels)).first()[0] or 0


def with_registrable_domain(df: DataFrame, suffix_rules: DataFrame, host: str | Column,
                            out_col: str = "domain") -> DataFrame:
    """Add the registrable domain of ``host`` under the suffix rules.

    The host's trailing k labels are looked up for every k up to the longest
    rule's number of labels. A plain rule matches its own text, a wildcard '*.s'
    matches k labels when the trailing k-1 are ``s``, and an exception '!x'
    makes the suffix x minus its first label. The exception wins, else the
    longest match. The domain is one label more than the suffix; the host
    itself when it is the suffix; its last label when no rule matches; IPv4
    addresses stay whole; a blank host gives NULL.
    """
    h = F.lower(strip(col_(host)))
    out = df.withColumn("_h", F.when(h != "", h))
    out = out.withColumn("_labels", F.split("_h", r"\."))
    n = F.size("_labels")
    # Used in place: as a column, the whole table would be copied into every row.
    rules = suffix_lookup(suffix_rules)
    depth = suffix_depth(suffix_rules)
    for k in range(1, depth + 1):
        out = out.withColumn(f"_s{k}", F.when(n >= k, F.array_join(F.slice("_labels", -k, k), ".")))
    out = out.withColumns({
        f"_p{k}": F.try_element_at(F.get(rules, _suffix_group(F.col(f"_s{k}"))), F.col(f"_s{k}"))
        for k in range(1, depth + 1)
    })
    flag = lambda k, name: F.coalesce(F.col(f"_p{k}.{name}"), F.lit(False))
    exceptions, matches = [F.lit(None).cast("int")], [F.lit(None).cast("int")]
    for k in range(depth, 0, -1):
        exceptions.append(F.when(flag(k, "is_exception"), F.lit(k - 1)))
        wildcard = flag(k - 1, "has_wildcard") & (n >= k) if k > 1 else F.lit(False)
        matches.append(F.when(flag(k, "is_rule") | wildcard, F.lit(k)))
    out = out.withColumn("_slen", F.coalesce(*exceptions, *matches))
    slen = F.col("_slen")
    domain = (
        F.when(F.col("_h").isNull(), F.lit(None).cast("string"))
        .when(F.col("_h").rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), F.col("_h"))
        .when(slen.isNull(), F.element_at("_labels", -1))
        .when(slen >= n, F.col("_h"))
        .otherwise(F.array_join(F.slice("_labels", -(slen + 1), slen + 1), "."))
    )
    out = computed_once(out, out_col, F.nullif(domain, F.lit("")))
    return out.drop("_h", "_labels", "_slen", *[f"_{x}{k}" for x in "sp" for k in range(1, depth + 1)])


def registrable_domains(hosts: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """Domain of each distinct non-blank hostname."""
    distinct = hosts.select("hostname").where(F.col("hostname").isNotNull() & (strip("hostname") != "")).distinct()
    return with_registrable_domain(distinct, suffix_rules, "hostname").select("hostname", "domain")


# ---------------------------------------------------------------- ownership

def owned_host_rules(markets: DataFrame) -> DataFrame:
    """Per market: owned hosts and contained tokens, normalised like keys."""
    def norm(arr: str) -> Column:
        return F.filter(F.transform(F.coalesce(F.col(arr), F.array()), host_rule_key), lambda t: t != "")

    return markets.select("market", norm("owned_citation_hosts").alias("_owned_hosts"),
                          norm("owned_citation_contains").alias("_owned_tokens"))


def owned_host_flag(host_key: Column, domain_key: Column) -> Column:
    """Owned when a token is a substring of host or domain, or an owned host
    equals either, or the host ends with '.' plus an owned host.

    The keys are read again for every rule, so they must be plain columns."""
    host, domain = F.coalesce(host_key, F.lit("")), F.coalesce(domain_key, F.lit(""))
    by_token = F.exists("_owned_tokens", lambda t: host.contains(t) | domain.contains(t))
    by_host = F.exists(
        "_owned_hosts", lambda e: (host == e) | (domain == e) | host.endswith(F.concat(F.lit("."), e)))
    return F.coalesce(by_token | by_host, F.lit(False))


def with_owned_host(df: DataFrame, markets: DataFrame, host: str = "hostname", domain: str = "domain",
                    out_col: str = "_owned_host") -> DataFrame:
    """Add whether the row's host or domain belongs to its market's brand.
    One rule row per market is broadcast, so no row is ever multiplied."""
    rules = bounded_broadcast(owned_host_rules(markets))
    # Before the join, so that each key is worked out once a row, not once a rule.
    keyed = df.withColumns({"_host_key": host_rule_key(host), "_domain_key": host_rule_key(domain)})
    joined = keyed.join(rules, "market", "left")
    flag = owned_host_flag(F.col("_host_key"), F.col("_domain_key"))
    return joined.withColumn(out_col, flag).drop("_owned_hosts", "_owned_tokens", "_host_key", "_domain_key")


def flag_owned_hosts(hosts: DataFrame, markets: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """Ownership of each market's distinct non-blank hostname."""
    distinct = hosts.select("market", "hostname").where(
        F.col("hostname").isNotNull() & (strip("hostname") != "")
    ).distinct()
    with_domain = with_registrable_domain(distinct, suffix_rules, "hostname")
    return with_owned_host(with_domain, markets).select(
        "market", "hostname", "domain", F.col("_owned_host").alias("owned")
    )


# ---------------------------------------------------------------- categories

def domain_override_map(domain_overrides: DataFrame) -> DataFrame:
    """Per market: normalised domain key to category, last line winning.

    The key drops a leading byte-order mark, is trimmed, case-folded and has
    trailing dots removed; empty keys are skipped. A 'www.' form stays a key
    of its own.
    """
    key = host_rule_key(F.regexp_replace(F.col("domain"), "^\ufeff", ""))
    return (
        domain_overrides.select("market", "line", key.alias("domain_key"), strip("category").alias("category"))
        .where(F.col("domain_key").isNotNull() & (F.col("domain_key") != ""))
        .groupBy("market", "domain_key")
        .agg(F.max_by("category", "line").alias("category"))
    )


def category_labels(categories: DataFrame) -> DataFrame:
    """Label of each distinct category value, NULL included once."""
    return categories.select("category").distinct().select("category", category_label("category").alias("label"))


def override_categories(rows: DataFrame, domain_overrides: DataFrame, markets: DataFrame,
                        suffix_rules: DataFrame, enriched: bool = False) -> DataFrame:
    """Final category: the market's override label for the domain, else
    'Owned' for owned hosts, else the row's own label. A blank override
    changes nothing; an override beats 'Owned'.

    A blank stored domain is first filled from the hostname. Rows that come
    straight from the enrichment (``enriched``) already carry their domain, and
    'Owned' or their own label as category, so neither is worked out again.
    """
    if enriched:
        filled, base = rows, empty_to_null("category")
    else:
        filled = with_registrable_domain(rows.withColumnRenamed("domain", "_stored_domain"), suffix_rules,
                                         "hostname", "_computed_domain")
        domain = F.when(nonempty(strip("_stored_domain")), F.col("_stored_domain")).otherwise(
            F.col("_computed_domain"))
        filled = filled.withColumn("domain", domain).drop("_stored_domain", "_computed_domain")
        filled = with_owned_host(filled, markets)
        base = F.when(F.col("_owned_host"), F.lit(OWNED)).otherwise(category_label("category"))
    overrides = bounded_broadcast(
        domain_override_map(domain_overrides).select(
            F.col("market").alias("_o_market"), F.col("domain_key").alias("_o_key"),
            category_label("category").alias("_o_label"),
        )
    )
    keyed = filled.withColumn("_d_key", host_rule_key("domain"))
    joined = keyed.join(
        overrides, (F.col("market") == F.col("_o_market")) & (F.col("_d_key") == F.col("_o_key")), "left"
    )
    return (
        joined.withColumn("category", F.coalesce(F.col("_o_label"), base))
        .drop("_o_market", "_o_key", "_o_label", "_d_key", "_owned_host")
    )


def category_file_impact(rows: DataFrame, domain_overrides: DataFrame, markets: DataFrame,
                         suffix_rules: DataFrame) -> DataFrame:
    """What each override rule does: the citations of its domain, and those whose
    category it changes. Rules that nothing cites and blank rules count 0.

    ``rows`` are enriched citations. They are counted by domain and category
    first, so that the rules meet counts instead of citations."""
    counts = rows.groupBy("market", "domain", "category").agg(F.count(F.lit(1)).alias("_n"))
    before = override_categories(counts, domain_overrides.limit(0), markets, suffix_rules, enriched=True)
    cited = computed_once(before, "domain_key", host_rule_key("domain")).groupBy("market", "domain_key", "category").agg(
        F.sum("_n").alias("_n"))
    rules = domain_override_map(domain_overrides).withColumn("category", category_label("category"))
    changed = F.col("rule.category").isNotNull() & ~F.col("rule.category").eqNullSafe(F.col("cited.category"))
    joined = rules.alias("rule").join(cited.alias("cited"), ["market", "domain_key"], "left")
    return joined.groupBy("market", "domain_key", "rule.category").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("citations"),
        F.coalesce(F.sum(F.when(changed, F.col("_n"))), F.lit(0)).alias("relabelled"))


def enrich_citations(exploded: DataFrame, markets: DataFrame, region_map: DataFrame,
                     suffix_rules: DataFrame) -> DataFrame:
    """Domain, owned-or-labelled category, author parsed from the URL,
    trimmed country and region."""
    return enrich_parsed(with_parsed_author(with_hosts(exploded), "author"), markets, region_map, suffix_rules)


def enrich_parsed(parsed: DataFrame, markets: DataFrame, region_map: DataFrame,
                  suffix_rules: DataFrame) -> DataFrame:
    """The enrichment of rows whose hosts and authors are already resolved."""
    out = with_registrable_domain(parsed, suffix_rules, "hostname")
    out = with_owned_host(out, markets)
    out = out.withColumn(
        "category", F.when(F.col("_owned_host"), F.lit(OWNED)).otherwise(category_label("category"))
    ).drop("_owned_host")
    out = out.withColumn("country", empty_to_null(strip("country")))
    return with_region(out, region_map)
