-- Hostname and path of each citation: supplied values kept, else parsed from the URL.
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
