-- Brand metrics per market and topic over the 30-day lookback (2026-12-02 .. 2026-12-31).
WITH s AS (
    SELECT DISTINCT a.answer_id, a.market, nullif(trim(a.topic.name), '') AS topic, a.mentions
    FROM answers a
    WHERE a.analysis_type = 'visibility'
      AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN DATE '2026-12-02' AND DATE '2026-12-31'
), tot AS (SELECT market, topic, count(*) AS answers FROM s GROUP BY ALL),
b AS (
    SELECT DISTINCT answer_id, market, topic, x AS asset, list_position(mentions, x) AS position
    FROM s, unnest(mentions) AS u(x) WHERE x IS NOT NULL AND trim(x) <> ''
), n AS (
    SELECT market, topic, asset, count(*) AS mentions, avg(position) AS average_position FROM b GROUP BY ALL
)
SELECT n.market, n.topic, n.asset, n.mentions, t.answers, n.mentions / t.answers AS visibility,
       n.mentions / sum(n.mentions) OVER (PARTITION BY n.market, n.topic) AS share_of_voice, n.average_position
FROM n JOIN tot t ON n.market = t.market AND n.topic IS NOT DISTINCT FROM t.topic
