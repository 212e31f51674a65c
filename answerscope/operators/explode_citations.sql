-- One row per citation: detail entries when present, else bare URLs.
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
