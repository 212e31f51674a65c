-- Top 20 brands per market, listed topic and metric over the lookback.
WITH s AS (
    SELECT DISTINCT a.answer_id, a.market, nullif(trim(a.topic.name), '') AS topic, a.mentions
    FROM answers a
    WHERE a.analysis_type = 'visibility'
      AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN DATE '2026-12-02' AND DATE '2026-12-31'
), tot AS (SELECT market, topic, count(*) AS answers FROM s GROUP BY ALL),
b AS (
    SELECT DISTINCT answer_id, market, topic, x AS asset, list_position(mentions, x) AS position
    FROM s, unnest(mentions) AS u(x) WHERE x IS NOT NULL AND trim(x) <> ''
), n AS (SELECT market, topic, asset, count(*) AS mentions, avg(position) AS average_position FROM b GROUP BY ALL),
lb AS (
    SELECT n.market, n.topic, n.asset, n.mentions / t.answers AS visibility_score,
           n.mentions / sum(n.mentions) OVER (PARTITION BY n.market, n.topic) AS share_of_voice, n.average_position
    FROM n JOIN tot t ON n.market = t.market AND n.topic IS NOT DISTINCT FROM t.topic
), tp AS (
    SELECT DISTINCT market, name AS topic,
           CASE WHEN status = 'active' OR status IS NULL THEN 'active' WHEN status = 'disabled' THEN 'disabled' END AS s
    FROM topics WHERE name IS NOT NULL AND name <> ''
), th AS (SELECT market, bool_or(s = 'active') AS has_active FROM tp WHERE s IS NOT NULL GROUP BY market),
listed AS (
    SELECT DISTINCT tp.market, tp.topic FROM tp JOIN th USING (market)
    WHERE tp.s = CASE WHEN th.has_active THEN 'active' ELSE 'disabled' END
), st AS (
    SELECT market, topic, 'visibility_score' AS metric, asset, visibility_score AS value FROM lb
    UNION ALL SELECT market, topic, 'share_of_voice', asset, share_of_voice FROM lb
    UNION ALL SELECT market, topic, 'average_position', asset, average_position FROM lb
), r AS (
    SELECT st.*, row_number() OVER (
        PARTITION BY st.market, st.topic, st.metric
        ORDER BY CASE WHEN st.metric = 'average_position' THEN st.value ELSE -st.value END, st.asset COLLATE "C") AS rank
    FROM st JOIN listed USING (market, topic) WHERE st.value IS NOT NULL
)
SELECT r.market, r.topic, r.metric, CAST(r.rank AS INTEGER) AS rank, r.asset, r.value,
       lower(r.asset) = lower(m.owned_asset)
       OR list_contains(list_transform(m.owned_aliases, lambda x: lower(x)), lower(r.asset)) AS owned
FROM r JOIN markets m USING (market) WHERE r.rank <= 20
