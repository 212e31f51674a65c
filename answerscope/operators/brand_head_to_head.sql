-- Competitors in answers with or without our brand, and who is named first.
WITH s AS (
    SELECT DISTINCT a.answer_id, a.market, nullif(trim(a.model.name), '') AS platform, a.mentions,
           list_transform(list_concat([m.owned_asset], m.owned_aliases), lambda x: lower(trim(x))) AS ours
    FROM answers a JOIN markets m USING (market)
    WHERE a.analysis_type = 'visibility'
      AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN CAST(m.start_date AS DATE) AND DATE '2026-12-31'
), e AS (
    SELECT answer_id, market, platform, ours, lower(trim(mentions[i])) AS name, i
    FROM s, unnest(range(1, len(mentions) + 1)) AS u(i) WHERE trim(mentions[i]) <> ''
), own AS (SELECT answer_id, min(i) AS first FROM e WHERE list_contains(ours, name) GROUP BY ALL),
rival AS (
    SELECT answer_id, market, platform, name, min(i) AS first FROM e WHERE NOT list_contains(ours, name) GROUP BY ALL
)
SELECT r.market, r.platform, r.name AS competitor, count(*) AS competitor_answers, count(o.first) AS shared_answers,
       count(*) FILTER (o.first < r.first) AS owned_first,
       count(*) FILTER (o.first < r.first) / nullif(count(o.first), 0) AS owned_first_share
FROM rival r LEFT JOIN own o USING (answer_id) GROUP BY r.market, r.platform, r.name
