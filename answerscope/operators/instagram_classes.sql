-- Instagram class, normalised URL, shortcode and embedded user of each distinct trimmed URL.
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
u AS (SELECT DISTINCT trim(url) AS url FROM rows_ WHERE trim(url) <> ''),
p AS (
    SELECT url,
           lower(regexp_extract(url, '^(?:[^/?#]*://)?([^/?#]*)(.*)$', 1)) AS auth,
           regexp_extract(url, '^(?:[^/?#]*://)?([^/?#]*)(.*)$', 2) AS tail
    FROM u
), q AS (
    SELECT url, auth, tail,
           list_filter(string_split(regexp_extract(tail, '^([^?#]*)', 1), '/'), lambda x: x <> '') AS s
    FROM p
), k AS (
    SELECT url, auth, tail, s,
           auth NOT LIKE '%instagram.com%' AS not_ig,
           lower(s[1]) IN ('p', 'reel', 'tv') AND s[2] IS NOT NULL AS m1,
           lower(s[2]) IN ('p', 'reel', 'tv') AND s[3] IS NOT NULL AS m2,
           s[1] IS NOT NULL AND lower(s[1]) NOT IN ('p', 'reel', 'tv', 'accounts', 'direct', 'explore', 'reels', 'stories') AS prof
    FROM q
)
SELECT url,
       CASE WHEN not_ig THEN 'Non-Instagram' WHEN m1 OR m2 THEN 'Post' WHEN prof THEN 'Profile'
            ELSE 'Other Instagram' END AS url_type,
       'https://' || CASE WHEN auth = 'instagram.com' THEN 'www.instagram.com' ELSE auth END || tail AS normalized_url,
       CASE WHEN not_ig THEN NULL WHEN m1 THEN s[2] WHEN m2 THEN s[3] END AS shortcode,
       CASE WHEN not_ig OR m1 THEN NULL WHEN m2 THEN s[1] WHEN prof THEN s[1] END AS embedded_username
FROM k
