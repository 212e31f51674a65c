-- Week-over-week change of each brand's visibility, with a two-proportion z-test.
WITH s AS (
    SELECT DISTINCT a.answer_id, a.market, nullif(trim(a.topic.name), '') AS topic, nullif(trim(a.model.name), '') AS platform,
           substr(a.date, 1, 10) >= '2026-12-25' AS now, a.mentions
    FROM answers a JOIN markets m USING (market)
    WHERE a.analysis_type = 'visibility' AND TRY_CAST(substr(a.date, 1, 10) AS DATE) >= CAST(m.start_date AS DATE)
      AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN DATE '2026-12-18' AND DATE '2026-12-31'
), g AS (
    SELECT market, topic, platform, nullif(count(*) FILTER (now), 0) AS all1, nullif(count(*) FILTER (NOT now), 0) AS all0
    FROM s GROUP BY ALL
), b AS (
    SELECT market, topic, platform, asset, count(*) FILTER (now) AS n1, count(*) FILTER (NOT now) AS n0
    FROM (SELECT DISTINCT answer_id, market, topic, platform, now, lower(trim(x)) AS asset
          FROM s, unnest(mentions) AS u(x) WHERE trim(x) <> '')
    GROUP BY ALL
), r AS (
    SELECT b.*, g.all1, g.all0, n1 / all1 AS visibility, n0 / all0 AS previous_visibility, (n1 + n0) / (all1 + all0) AS p
    FROM b JOIN g ON b.market = g.market AND b.topic IS NOT DISTINCT FROM g.topic AND b.platform IS NOT DISTINCT FROM g.platform
), z AS (
    SELECT *, visibility - previous_visibility AS change,
           (visibility - previous_visibility) / nullif(sqrt(p * (1 - p) * (1 / all1 + 1 / all0)), 0) AS z_score
    FROM r
)
SELECT market, topic, platform, asset, visibility, previous_visibility, change, z_score,
       coalesce(abs(z_score) >= 1.96, false) AS notable
FROM z
