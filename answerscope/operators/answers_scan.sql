-- Visibility answers of each market's window, once per answer.
SELECT DISTINCT
    a.answer_id, a.market, TRY_CAST(substr(a.date, 1, 10) AS DATE) AS date,
    a.model.name AS platform, a.topic.name AS topic, a.region.name AS country, a.prompt.name AS prompt,
    a.tags, a.mentions, a.citations, a.citation_details
FROM answers a
JOIN markets m USING (market)
WHERE a.analysis_type = 'visibility'
  AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN CAST(m.start_date AS DATE) AND DATE '2026-12-31'
