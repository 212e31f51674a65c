-- Visibility, share of voice and average position per daily slice and brand, from answers.
WITH s AS (
    SELECT DISTINCT a.answer_id, a.market, TRY_CAST(substr(a.date, 1, 10) AS DATE) AS date,
           nullif(trim(a.region.name), '') AS country, nullif(trim(a.topic.name), '') AS topic,
           nullif(trim(a.model.name), '') AS platform, a.mentions
    FROM answers a JOIN markets m USING (market)
    WHERE a.analysis_type = 'visibility'
      AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN CAST(m.start_date AS DATE) AND DATE '2026-12-31'
), tot AS (
    SELECT market, date, country, topic, platform, count(*) AS answers FROM s GROUP BY ALL
), b AS (
    SELECT DISTINCT answer_id, market, date, country, topic, platform, x AS asset,
           list_position(mentions, x) AS position
    FROM s, unnest(mentions) AS u(x)
    WHERE x IS NOT NULL AND trim(x) <> ''
), n AS (
    SELECT market, date, country, topic, platform, asset, count(*) AS mentions, avg(position) AS average_position
    FROM b GROUP BY ALL
)
SELECT n.market, n.date, n.country, n.topic, n.platform, n.asset, n.mentions, t.answers,
       n.mentions / t.answers AS visibility,
       n.mentions / sum(n.mentions) OVER (PARTITION BY n.market, n.date, n.country, n.topic, n.platform) AS share_of_voice,
       n.average_position
FROM n JOIN tot t
  ON n.market = t.market AND n.date IS NOT DISTINCT FROM t.date AND n.country IS NOT DISTINCT FROM t.country
 AND n.topic IS NOT DISTINCT FROM t.topic AND n.platform IS NOT DISTINCT FROM t.platform
