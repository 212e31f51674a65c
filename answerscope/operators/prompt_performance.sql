-- Answers, own visibility and strongest competitor of every tracked prompt.
WITH p AS (
    SELECT market, prompt, status, bool_or(status = 'active') OVER (PARTITION BY market) AS has_active
    FROM prompts WHERE analysis_type = 'visibility' AND status IN ('active', 'disabled')
), tracked AS (
    SELECT DISTINCT market, trim(prompt, E' \t\n\r') AS prompt FROM p
    WHERE status = CASE WHEN has_active THEN 'active' ELSE 'disabled' END AND trim(prompt, E' \t\n\r') <> ''
), s AS (
    SELECT DISTINCT a.answer_id, a.market, TRY_CAST(substr(a.date, 1, 10) AS DATE) AS date, t.prompt, a.mentions,
           list_transform(list_concat([m.owned_asset], m.owned_aliases), lambda x: lower(trim(x))) AS ours
    FROM answers a JOIN markets m USING (market)
    JOIN tracked t ON t.market = a.market AND t.prompt = trim(a.prompt.name, E' \t\n\r')
    WHERE a.analysis_type = 'visibility'
      AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN CAST(m.start_date AS DATE) AND DATE '2026-12-31'
), e AS (
    SELECT DISTINCT answer_id, market, prompt, lower(trim(x)) AS name, list_contains(ours, lower(trim(x))) AS own
    FROM s, unnest(mentions) AS u(x) WHERE trim(x) <> ''
), n AS (SELECT market, prompt, count(*) AS answers, max(date) AS last_date FROM s GROUP BY ALL),
o AS (SELECT market, prompt, count(DISTINCT answer_id) AS owned_answers FROM e WHERE own GROUP BY ALL),
c AS (SELECT market, prompt, name, count(*) AS k FROM e WHERE NOT own GROUP BY ALL),
top AS (
    SELECT market, prompt, name, k FROM c
    QUALIFY row_number() OVER (PARTITION BY market, prompt ORDER BY k DESC, name) = 1
)
SELECT t.market, t.prompt, coalesce(n.answers, 0) AS answers, n.last_date, coalesce(o.owned_answers, 0) AS owned_answers,
       coalesce(o.owned_answers, 0) / n.answers AS owned_visibility, top.name AS top_competitor,
       coalesce(top.k, 0) AS competitor_answers
FROM tracked t LEFT JOIN n USING (market, prompt) LEFT JOIN o USING (market, prompt) LEFT JOIN top USING (market, prompt)
