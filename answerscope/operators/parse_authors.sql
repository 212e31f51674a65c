-- Author of each citation parsed from its URL by site.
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
