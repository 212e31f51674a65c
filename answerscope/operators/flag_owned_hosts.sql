-- Ownership of each market's distinct non-blank citation hostname by owned hosts and tokens.
WITH ch AS (
    WITH s AS (
        SELECT DISTINCT a.answer_id, a.market, a.citations, a.citation_details
        FROM answers a JOIN markets m USING (market)
        WHERE a.analysis_type = 'visibility'
          AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN CAST(m.start_date AS DATE) AND DATE '2026-12-31'
    ), d AS (
        SELECT answer_id, market, i - 1 AS pos, 'details' AS source, citation_details[i].url AS url,
               citation_details[i].hostname AS hostname, citation_details[i].path AS path
        FROM s, range(1, len(citation_details) + 1) AS r(i)
        WHERE len(citation_details) > 0
    ), c AS (
        SELECT answer_id, market, i - 1 AS pos, 'citations' AS source, citations[i] AS url, NULL AS hostname, NULL AS path
        FROM s, range(1, len(citations) + 1) AS r(i)
        WHERE coalesce(len(citation_details), 0) = 0 AND citations[i] IS NOT NULL
    ), rows_ AS (SELECT * FROM d UNION ALL SELECT * FROM c)
    SELECT answer_id, market, pos, url,
           CASE WHEN hostname IS NOT NULL AND length(hostname) > 0 THEN hostname
                WHEN url LIKE '%//%' THEN nullif(lower(regexp_extract(url, '//(?:[^/?#]*@)?([^/?#:]*)', 1)), '')
           END AS hostname,
           CASE WHEN source = 'details' THEN path
                WHEN url LIKE '%//%' THEN nullif(regexp_replace(
                    regexp_extract(url, '//(?:[^/?#]*@)?[^/?#:]*(?::[^/?#]*)?([^?#]*)', 1), ';[^/]*$', ''), '')
           END AS path
    FROM rows_
), hosts AS (
    SELECT DISTINCT hostname FROM ch WHERE hostname IS NOT NULL AND trim(hostname) <> ''
), mh AS (
    SELECT DISTINCT market, hostname FROM ch WHERE hostname IS NOT NULL AND trim(hostname) <> ''
), rules AS (
    SELECT lower(trim(rule)) AS rule FROM suffix_rules WHERE trim(rule) <> '' AND NOT starts_with(trim(rule), '//')
), probe AS (
    SELECT CASE WHEN starts_with(rule, '!') THEN substr(rule, 2)
                WHEN starts_with(rule, '*.') THEN substr(rule, 3) ELSE rule END AS s,
           bool_or(NOT starts_with(rule, '!') AND NOT starts_with(rule, '*.')) AS is_rule,
           bool_or(starts_with(rule, '!')) AS is_exc,
           bool_or(starts_with(rule, '*.')) AS has_wild
    FROM rules GROUP BY 1
), h AS (
    SELECT hostname, lower(trim(hostname)) AS h, string_split(lower(trim(hostname)), '.') AS labels FROM hosts
), cand AS (
    SELECT hostname, h, labels, k, array_to_string(labels[len(labels) - k + 1:], '.') AS c
    FROM h, range(1, 7) AS r(k) WHERE len(labels) >= k
), m AS (
    SELECT cand.*, coalesce(p.is_rule, false) AS is_rule, coalesce(p.is_exc, false) AS is_exc,
           coalesce(p.has_wild, false) AS has_wild
    FROM cand LEFT JOIN probe p ON p.s = cand.c
), hits AS (
    SELECT cur.hostname, cur.h, cur.labels,
           max(CASE WHEN cur.is_exc THEN cur.k - 1 END) AS exc_len,
           max(CASE WHEN cur.is_rule OR coalesce(prev.has_wild, false) THEN cur.k END) AS rule_len
    FROM m cur LEFT JOIN m prev ON prev.hostname = cur.hostname AND prev.k = cur.k - 1
    GROUP BY cur.hostname, cur.h, cur.labels
), d AS (
    SELECT hostname, h, labels, coalesce(exc_len, rule_len) AS slen FROM hits
), dom AS (
    SELECT hostname,
           nullif(CASE WHEN regexp_matches(h, '^[0-9]{1,3}(\.[0-9]{1,3}){3}$') THEN h
                       WHEN slen IS NULL THEN labels[len(labels)]
                       WHEN slen >= len(labels) THEN h
                       ELSE array_to_string(labels[len(labels) - slen:], '.') END, '') AS domain
    FROM d
), keys AS (
    SELECT mh.market, mh.hostname, dom.domain,
           rtrim(lower(trim(mh.hostname)), '.') AS hk, rtrim(lower(trim(dom.domain)), '.') AS dk,
           list_filter(list_transform(m.owned_citation_hosts, lambda x: rtrim(lower(trim(x)), '.')), lambda x: x <> '') AS hosts_,
           list_filter(list_transform(m.owned_citation_contains, lambda x: rtrim(lower(trim(x)), '.')), lambda x: x <> '') AS tokens
    FROM mh JOIN dom USING (hostname) JOIN markets m USING (market)
)
SELECT market, hostname, domain,
       coalesce(len(list_filter(tokens, lambda t: contains(hk, t) OR coalesce(contains(dk, t), false))) > 0, false)
       OR coalesce(len(list_filter(hosts_, lambda e: hk = e OR coalesce(dk = e, false) OR ends_with(hk, '.' || e))) > 0, false)
       AS owned
FROM keys
