-- Answers dated before the watermark that landed after the history load (06:00 Toronto, day after).
WITH labels AS (SELECT lower(trim(region)) AS lk, min(region) AS label FROM region_map GROUP BY 1),
s AS (SELECT *, trim(country) AS c_, trim(region) AS r_ FROM stored_citations),
g AS (
    SELECT s.date,
           CASE WHEN s.c_ <> '' THEN s.c_
                WHEN s.r_ IS NULL OR s.r_ = '' OR l.label IS NOT NULL THEN NULL
                ELSE s.r_ END AS country
    FROM s LEFT JOIN labels l ON lower(s.r_) = l.lk
), mc AS (SELECT DISTINCT market, c AS country FROM markets, unnest(countries) AS u(c)),
w AS (SELECT mc.market, max(CAST(substr(g.date, 1, 10) AS DATE)) AS watermark FROM g JOIN mc USING (country) GROUP BY 1),
a AS (
    SELECT DISTINCT a.answer_id, a.market, TRY_CAST(substr(a.date, 1, 10) AS DATE) AS date, a.landed_at,
           a.citations, a.citation_details
    FROM answers a JOIN markets m USING (market)
    WHERE a.analysis_type = 'visibility'
      AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN CAST(m.start_date AS DATE) AND DATE '2026-12-31'
)
SELECT a.market, a.date, count(*) AS late_answers,
       sum(CASE WHEN coalesce(len(a.citation_details), 0) > 0 THEN len(a.citation_details)
                ELSE coalesce(len(list_filter(a.citations, lambda u: u IS NOT NULL)), 0) END) AS citations
FROM a JOIN w USING (market)
WHERE a.date < w.watermark
  AND a.landed_at > timezone('America/Toronto', CAST(w.watermark + INTERVAL 1 DAY + INTERVAL 6 HOUR AS TIMESTAMP))
GROUP BY a.market, a.date
