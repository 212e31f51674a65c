-- Blank citation authors filled from resolved lookups of keys on the 2026-12-01 worklist.
WITH s AS (
    SELECT DISTINCT a.answer_id, TRY_CAST(substr(a.date, 1, 10) AS DATE) AS date, a.citations, a.citation_details
    FROM answers a JOIN markets m USING (market)
    WHERE a.analysis_type = 'visibility'
      AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN CAST(m.start_date AS DATE) AND DATE '2026-12-31'
), d AS (
    SELECT answer_id, date, i - 1 AS pos, 'details' AS source, citation_details[i].url AS url,
           citation_details[i].hostname AS hostname, citation_details[i].path AS path
    FROM s, range(1, len(citation_details) + 1) AS r(i)
    WHERE len(citation_details) > 0
), cit AS (
    SELECT answer_id, date, i - 1 AS pos, 'citations' AS source, citations[i] AS url, NULL AS hostname, NULL AS path
    FROM s, range(1, len(citations) + 1) AS r(i)
    WHERE coalesce(len(citation_details), 0) = 0 AND citations[i] IS NOT NULL
), rows_ AS (SELECT * FROM d UNION ALL SELECT * FROM cit),
h AS (
    SELECT answer_id, date, pos, url,
           CASE WHEN hostname IS NOT NULL AND length(hostname) > 0 THEN hostname
                WHEN url LIKE '%//%' THEN nullif(lower(regexp_extract(url, '//(?:[^/?#]*@)?([^/?#:]*)', 1)), '')
           END AS host
    FROM rows_
), k AS (
    SELECT answer_id, date, pos, url,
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
           END AS embedded,
           CASE WHEN auth NOT LIKE '%instagram.com%' THEN NULL
                WHEN lower(g[1]) IN ('p', 'reel', 'tv') AND g[2] IS NOT NULL THEN g[2]
                WHEN lower(g[2]) IN ('p', 'reel', 'tv') AND g[3] IS NOT NULL THEN g[3]
           END AS shortcode,
           CASE WHEN own = 'youtu.be' AND len(s) > 0 THEN s[1]
                WHEN url LIKE '%?%' AND regexp_matches(regexp_extract(url, '\?([^#]*)', 1), '(^|&)v=')
                     AND url_decode(replace(regexp_extract(regexp_extract(url, '\?([^#]*)', 1), '(?:^|&)v=([^&]*)', 1), '+', ' ')) <> ''
                    THEN url_decode(replace(regexp_extract(regexp_extract(url, '\?([^#]*)', 1), '(?:^|&)v=([^&]*)', 1), '+', ' '))
                WHEN lower(s[1]) IN ('watch', 'shorts', 'embed', 'live', 'v') AND s[2] IS NOT NULL THEN s[2]
           END AS video_key
    FROM k
), a AS (
SELECT answer_id, date, pos, url, hk, shortcode, video_key,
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
), c AS (
    SELECT CASE WHEN (hk = 'instagram.com' OR hk LIKE '%.instagram.com') AND shortcode IS NOT NULL THEN 'instagram'
                WHEN (hk = 'youtu.be' OR hk = 'youtube.com' OR hk LIKE '%.youtube.com') AND video_key IS NOT NULL THEN 'youtube'
           END AS site,
           CASE WHEN (hk = 'instagram.com' OR hk LIKE '%.instagram.com') AND shortcode IS NOT NULL THEN shortcode
                WHEN (hk = 'youtu.be' OR hk = 'youtube.com' OR hk LIKE '%.youtube.com') AND video_key IS NOT NULL THEN video_key
           END AS key,
           url, answer_id, pos
    FROM a
    WHERE (author IS NULL OR trim(author) = '') AND url IS NOT NULL AND trim(url) <> ''
      AND (date IS NULL OR date >= DATE '2026-12-01')
), wl AS (
    SELECT DISTINCT site, key FROM c WHERE site IS NOT NULL
), keyed AS (
    SELECT answer_id, pos, author,
           CASE WHEN (hk = 'instagram.com' OR hk LIKE '%.instagram.com') AND shortcode IS NOT NULL THEN 'instagram'
                WHEN (hk = 'youtu.be' OR hk = 'youtube.com' OR hk LIKE '%.youtube.com') AND video_key IS NOT NULL THEN 'youtube'
           END AS site,
           CASE WHEN (hk = 'instagram.com' OR hk LIKE '%.instagram.com') AND shortcode IS NOT NULL THEN shortcode
                WHEN (hk = 'youtu.be' OR hk = 'youtube.com' OR hk LIKE '%.youtube.com') AND video_key IS NOT NULL THEN video_key
           END AS key
    FROM a
), yr AS (
    SELECT key, fetched_at,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
    FROM author_lookups WHERE site = 'youtube'
), ya AS (
    SELECT key, fetched_at,
           coalesce(
               CASE WHEN trim(split_part(regexp_extract(trim(p ->> 'author_url'), '//[^/?#]*([^?#]*)', 1), '/', 2)) LIKE '@%'
                     AND trim(substr(trim(split_part(regexp_extract(trim(p ->> 'author_url'), '//[^/?#]*([^?#]*)', 1), '/', 2)), 2)) <> ''
                    THEN '@' || trim(substr(trim(split_part(regexp_extract(trim(p ->> 'author_url'), '//[^/?#]*([^?#]*)', 1), '/', 2)), 2)) END,
               nullif(trim(p ->> 'author_name'), '')) AS author
    FROM yr
), yt AS (
    SELECT key, arg_max(author, fetched_at) FILTER (WHERE author IS NOT NULL) AS author FROM ya GROUP BY key
), insta AS (
    SELECT key, arg_max(CASE WHEN trim(regexp_replace(trim(author), '^@+', '')) <> ''
                             THEN '@' || trim(regexp_replace(trim(author), '^@+', '')) END, fetched_at) AS author
    FROM author_lookups WHERE site = 'instagram' AND author IS NOT NULL AND trim(author) <> '' GROUP BY key
), res AS (
    SELECT 'youtube' AS site, key, author FROM yt WHERE author IS NOT NULL
    UNION ALL SELECT 'instagram', key, author FROM insta WHERE author IS NOT NULL
)
SELECT k.answer_id, k.pos,
       CASE WHEN (k.author IS NULL OR trim(k.author) = '') AND w.key IS NOT NULL AND r.author IS NOT NULL
            THEN r.author ELSE k.author END AS author
FROM keyed k
LEFT JOIN wl w ON w.site = k.site AND w.key = k.key
LEFT JOIN res r ON r.site = k.site AND r.key = k.key
