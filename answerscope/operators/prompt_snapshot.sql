-- Active visibility prompts per market, or disabled ones when a market has none.
WITH p AS (SELECT * FROM prompts WHERE analysis_type = 'visibility' AND status IN ('active', 'disabled')),
h AS (SELECT market, bool_or(status = 'active') AS has_active FROM p GROUP BY market)
SELECT p.market, p.prompt, p.topic.name AS topic,
       nullif(array_to_string(list_filter(list_transform(p.tags, lambda x: x.name), lambda n: n IS NOT NULL AND n <> ''), '|'), '') AS tags,
       nullif(array_to_string(list_filter(list_transform(p.regions, lambda x: x.name), lambda n: n IS NOT NULL AND n <> ''), '|'), '') AS regions,
       nullif(array_to_string(list_filter(list_transform(p.platforms, lambda x: x.name), lambda n: n IS NOT NULL AND n <> ''), '|'), '') AS platforms
FROM p JOIN h USING (market)
WHERE p.status = CASE WHEN h.has_active THEN 'active' ELSE 'disabled' END
