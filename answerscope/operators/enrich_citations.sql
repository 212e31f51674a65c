-- Enriched citation rows: domain, owned or labelled category, parsed author, trimmed country and region.
WITH e AS (
        WITH s AS (
            SELECT DISTINCT a.answer_id, a.market, TRY_CAST(substr(a.date, 1, 10) AS DATE) AS date,
                   a.model.name AS platform, a.topic.name AS topic, a.region.name AS country, a.prompt.name AS prompt,
                   a.tags, a.mentions, a.citations, a.citation_details
            FROM answers a JOIN markets m USING (market)
            WHERE a.analysis_type = 'visibility'
              AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN CAST(m.start_date AS DATE) AND DATE '2026-12-31'
        ), base AS (
            SELECT *, nullif(prompt, '') AS prompt_, nullif(array_to_string(tags, '|'), '') AS tags_,
                   nullif(array_to_string(mentions, '|'), '') AS mentioned
            FROM s
        ), d AS (
            SELECT answer_id, i - 1 AS pos, 'details' AS source, market, date, topic, platform,
                   citation_details[i].citation_category AS category, mentioned, citation_details[i].url AS url,
                   citation_details[i].hostname AS hostname, citation_details[i].path AS path,
                   prompt_ AS prompt, tags_ AS tags, country
            FROM base, range(1, len(citation_details) + 1) AS r(i)
            WHERE len(citation_details) > 0
        ), c AS (
            SELECT answer_id, i - 1 AS pos, 'citations' AS source, market, date, topic, platform,
                   NULL AS category, mentioned, citations[i] AS url, NULL AS hostname, NULL AS path,
                   prompt_ AS prompt, tags_ AS tags, country
            FROM base, range(1, len(citations) + 1) AS r(i)
            WHERE coalesce(len(citation_details), 0) = 0 AND citations[i] IS NOT NULL
        )
        SELECT * FROM d UNION ALL SELECT * FROM c
), hosted AS (
    SELECT e.*,
           CASE WHEN e.hostname IS NOT NULL AND length(e.hostname) > 0 THEN e.hostname
                WHEN e.url LIKE '%//%' THEN nullif(lower(regexp_extract(e.url, '//(?:[^/?#]*@)?([^/?#:]*)', 1)), '')
           END AS host,
           CASE WHEN e.source = 'details' THEN e.path
                WHEN e.url LIKE '%//%' THEN nullif(regexp_replace(
                    regexp_extract(e.url, '//(?:[^/?#]*@)?[^/?#:]*(?::[^/?#]*)?([^?#]*)', 1), ';[^/]*$', ''), '')
           END AS path_
    FROM e
), pairs AS (
    SELECT DISTINCT lower(trim(c)) AS k, region FROM region_map, unnest(countries) AS u(c) WHERE trim(c) <> ''
), lookup AS (SELECT k, min(region) AS region FROM pairs GROUP BY k)
SELECT h.answer_id, h.pos, h.market, h.date, h.topic, h.platform,
       CASE WHEN coalesce(o.owned, false) THEN 'Owned' ELSE l.label END AS category,
       h.mentioned, h.url, h.host AS hostname, dm.domain, h.path_ AS path, pa.author, h.prompt, h.tags,
       nullif(trim(h.country), '') AS country,
       CASE WHEN nullif(trim(h.country), '') IS NULL THEN NULL ELSE lk.region END AS region
FROM hosted h
LEFT JOIN (
        WITH ch AS (
            WITH s AS (
                SELECT DISTINCT a.answer_id, a.citations, a.citation_details
                FROM answers a JOIN markets m USING (market)
                WHERE a.analysis_type = 'visibility'
                  AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN CAST(m.start_date AS DATE) AND DATE '2026-12-31'
            ), d AS (
                SELECT answer_id, i - 1 AS pos, 'details' AS source, citation_details[i].url AS url,
                       citation_details[i].hostname AS hostname, citation_details[i].path AS path
                FROM s, range(1, len(citation_details) + 1) AS r(i)
                WHERE len(citation_details) > 0
            ), c AS (
                SELECT answer_id, i - 1 AS pos, 'citations' AS source, citations[i] AS url, NULL AS hostname, NULL AS path
                FROM s, range(1, len(citations) + 1) AS r(i)
                WHERE coalesce(len(citation_details), 0) = 0 AND citations[i] IS NOT NULL
            ), rows_ AS (SELECT * FROM d UNION ALL SELECT * FROM c)
            SELECT answer_id, pos, url,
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
        )
        SELECT hostname,
               nullif(CASE WHEN regexp_matches(h, '^[0-9]{1,3}(\.[0-9]{1,3}){3}$') THEN h
                           WHEN slen IS NULL THEN labels[len(labels)]
                           WHEN slen >= len(labels) THEN h
                           ELSE array_to_string(labels[len(labels) - slen:], '.') END, '') AS domain
        FROM d
) dm ON dm.hostname = h.host
LEFT JOIN (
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
) o ON o.market = h.market AND o.hostname = h.host
LEFT JOIN (
        WITH cats AS (
            SELECT DISTINCT d.citation_category AS category
            FROM answers a, unnest(a.citation_details) AS u(d)
        ), v AS (
            SELECT category, trim(category) AS t, replace(trim(category), '_', ' ') AS spaced FROM cats
        ), words AS (
            SELECT category, t, spaced, w, wi
            FROM v, unnest(string_split_regex(trim(spaced), '\s+')) WITH ORDINALITY AS u(w, wi)
            WHERE t IS NOT NULL AND t <> ''
        ), titled AS (
            SELECT category, wi,
                   CASE WHEN lower(w) = 'pr' THEN 'PR'
                        ELSE array_to_string(list_transform(range(1, length(w) + 1), lambda i:
                            CASE WHEN regexp_matches(substr(w, i, 1), '\p{L}')
                                      AND (i = 1 OR NOT regexp_matches(substr(w, i - 1, 1), '\p{L}'))
                                 THEN upper(substr(w, i, 1)) ELSE lower(substr(w, i, 1)) END), '') END AS tw
            FROM words
        ), joined AS (
            SELECT category, string_agg(tw, ' ' ORDER BY wi) AS label FROM titled GROUP BY category
        )
        SELECT v.category,
               CASE WHEN v.t IS NULL OR v.t = '' THEN NULL
                    WHEN lower(v.spaced) IN ('institution', 'earned institutions') THEN 'Institutions'
                    ELSE j.label END AS label
        FROM v LEFT JOIN joined j ON j.category IS NOT DISTINCT FROM v.category
) l ON l.category IS NOT DISTINCT FROM h.category
LEFT JOIN (
        WITH s AS (
            SELECT DISTINCT a.answer_id, a.citations, a.citation_details
            FROM answers a JOIN markets m USING (market)
            WHERE a.analysis_type = 'visibility'
              AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN CAST(m.start_date AS DATE) AND DATE '2026-12-31'
        ), d AS (
            SELECT answer_id, i - 1 AS pos, 'details' AS source, citation_details[i].url AS url,
                   citation_details[i].hostname AS hostname, citation_details[i].path AS path
            FROM s, range(1, len(citation_details) + 1) AS r(i)
            WHERE len(citation_details) > 0
        ), c AS (
            SELECT answer_id, i - 1 AS pos, 'citations' AS source, citations[i] AS url, NULL AS hostname, NULL AS path
            FROM s, range(1, len(citations) + 1) AS r(i)
            WHERE coalesce(len(citation_details), 0) = 0 AND citations[i] IS NOT NULL
        ), rows_ AS (SELECT * FROM d UNION ALL SELECT * FROM c),
        h AS (
            SELECT answer_id, pos, url,
                   CASE WHEN hostname IS NOT NULL AND length(hostname) > 0 THEN hostname
                        WHEN url LIKE '%//%' THEN nullif(lower(regexp_extract(url, '//(?:[^/?#]*@)?([^/?#:]*)', 1)), '')
                   END AS host
            FROM rows_
        ), k AS (
            SELECT answer_id, pos, url,
                   regexp_replace(CASE WHEN trim(host) <> '' THEN lower(trim(host))
                                       WHEN url LIKE '%//%' THEN nullif(lower(regexp_extract(url, '//(?:[^/?#]*@)?([^/?#:]*)', 1)), '')
                                  END, '^www\.', '') AS hk,
                   regexp_replace(CASE WHEN url LIKE '%//%' THEN lower(regexp_extract(url, '//(?:[^/?#]*@)?([^/?#:]*)', 1)) END,
                                  '^www\.', '') AS own,
                   list_filter(string_split(CASE WHEN url LIKE '%//%' THEN regexp_replace(
                       regexp_extract(url, '//(?:[^/?#]*@)?[^/?#:]*(?::[^/?#]*)?([^?#]*)', 1), ';[^/]*$', '') ELSE '' END, '/'),
                       lambda x: x <> '') AS s,
                   lower(regexp_extract(trim(url), '^(?:[^/?#]*://)?([^/?#]*)(.*)$', 1)) AS auth,
                   list_filter(string_split(regexp_extract(regexp_extract(trim(url), '^(?:[^/?#]*://)?([^/?#]*)(.*)$', 2),
                                                           '^([^?#]*)', 1), '/'), lambda x: x <> '') AS g
            FROM h
        ), ig AS (
            SELECT *,
                   CASE WHEN auth NOT LIKE '%instagram.com%' THEN NULL
                        WHEN lower(g[1]) IN ('p', 'reel', 'tv') AND g[2] IS NOT NULL THEN NULL
                        WHEN lower(g[2]) IN ('p', 'reel', 'tv') AND g[3] IS NOT NULL THEN g[1]
                        WHEN g[1] IS NOT NULL AND lower(g[1]) NOT IN ('p', 'reel', 'tv', 'accounts', 'direct', 'explore', 'reels', 'stories')
                            THEN g[1]
                   END AS embedded
            FROM k
        )
        SELECT answer_id, pos,
               CASE WHEN url IS NULL OR trim(url) = '' THEN NULL
                    WHEN hk = 'reddit.com' OR hk LIKE '%.reddit.com' THEN
                        CASE WHEN lower(s[1]) = 'r' AND trim(s[2]) <> '' THEN 'r/' || trim(s[2]) END
                    WHEN hk = 'youtu.be' OR hk = 'youtube.com' OR hk LIKE '%.youtube.com' THEN
                        CASE WHEN own = 'youtu.be' THEN NULL
                             WHEN s[1] LIKE '@%' THEN CASE WHEN trim(substr(s[1], 2)) <> '' THEN '@' || trim(substr(s[1], 2)) END
                             WHEN s[1] IN ('c', 'user') AND trim(s[2]) <> '' THEN '@' || trim(s[2])
                             WHEN s[1] = 'channel' AND trim(s[2]) <> '' THEN trim(s[2])
                        END
                    WHEN hk = 'instagram.com' OR hk LIKE '%.instagram.com' THEN
                        CASE WHEN trim(regexp_replace(trim(embedded), '^@+', '')) <> ''
                             THEN '@' || trim(regexp_replace(trim(embedded), '^@+', '')) END
               END AS author
        FROM ig
) pa ON pa.answer_id = h.answer_id AND pa.pos = h.pos
LEFT JOIN lookup lk ON lk.k = lower(trim(h.country))
