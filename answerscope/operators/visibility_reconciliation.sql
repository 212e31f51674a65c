-- Reported visibility beside the share of answers that mention the asset.
WITH r AS (
    SELECT v.market, TRY_CAST(substr(v.date, 1, 10) AS DATE) AS date, trim(v.region.name) AS country, trim(v.topic.name) AS topic,
           trim(v.model.name) AS platform, trim(v.asset.name) AS asset, v.visibility_score AS reported
    FROM visibility_daily v JOIN markets m USING (market)
    WHERE TRY_CAST(substr(v.date, 1, 10) AS DATE) BETWEEN CAST(m.start_date AS DATE) AND DATE '2026-12-31'
      AND trim(v.region.name) <> '' AND trim(v.topic.name) <> '' AND trim(v.model.name) <> '' AND trim(v.asset.name) <> ''
    QUALIFY row_number() OVER (PARTITION BY v.market, TRY_CAST(substr(v.date, 1, 10) AS DATE), trim(v.region.name),
                               trim(v.topic.name), trim(v.model.name), trim(v.asset.name) ORDER BY v.seq DESC) = 1
), s AS (
    SELECT DISTINCT a.answer_id, a.market, TRY_CAST(substr(a.date, 1, 10) AS DATE) AS date, trim(a.region.name) AS country,
           trim(a.topic.name) AS topic, trim(a.model.name) AS platform, a.mentions
    FROM answers a JOIN markets m USING (market)
    WHERE a.analysis_type = 'visibility' AND trim(a.region.name) <> '' AND trim(a.topic.name) <> '' AND trim(a.model.name) <> ''
      AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN CAST(m.start_date AS DATE) AND DATE '2026-12-31'
), n AS (SELECT market, date, country, topic, platform, count(*) AS slice_answers FROM s GROUP BY ALL),
m AS (
    SELECT market, date, country, topic, platform, asset, count(*) AS k
    FROM (SELECT DISTINCT answer_id, market, date, country, topic, platform, trim(x) AS asset
          FROM s, unnest(mentions) AS u(x) WHERE trim(x) <> '')
    GROUP BY ALL
), g AS (
    SELECT market, date, country, topic, platform, asset FROM r UNION SELECT market, date, country, topic, platform, asset FROM m
)
SELECT market, date, country, topic, platform, asset, r.reported, coalesce(n.slice_answers, 0) AS slice_answers,
       coalesce(m.k, 0) / n.slice_answers AS computed, r.reported - coalesce(m.k, 0) / n.slice_answers AS difference,
       CASE WHEN m.k IS NULL THEN 'report_only'
            WHEN (market, date, country, topic, platform, asset) IN (SELECT (market, date, country, topic, platform, asset) FROM r)
            THEN 'both' ELSE 'answers_only' END AS status
FROM g LEFT JOIN r USING (market, date, country, topic, platform, asset)
LEFT JOIN n USING (market, date, country, topic, platform) LEFT JOIN m USING (market, date, country, topic, platform, asset)
