-- Stored prompts sharing no region with the atlantic snapshot, then that snapshot.
WITH flat AS (
    SELECT market, status, analysis_type, prompt, topic.name AS topic,
           nullif(array_to_string(list_filter(list_transform(tags, lambda x: x.name), lambda n: n IS NOT NULL AND n <> ''), '|'), '') AS tags,
           nullif(array_to_string(list_filter(list_transform(regions, lambda x: x.name), lambda n: n IS NOT NULL AND n <> ''), '|'), '') AS regions,
           nullif(array_to_string(list_filter(list_transform(platforms, lambda x: x.name), lambda n: n IS NOT NULL AND n <> ''), '|'), '') AS platforms
    FROM prompts
), p AS (SELECT * FROM flat WHERE analysis_type = 'visibility' AND status IN ('active', 'disabled')),
h AS (SELECT market, bool_or(status = 'active') AS has_active FROM p GROUP BY market),
batch AS (
    SELECT p.prompt, p.topic, p.tags, p.regions, p.platforms FROM p JOIN h USING (market)
    WHERE p.market = 'atlantic' AND p.status = CASE WHEN h.has_active THEN 'active' ELSE 'disabled' END
), tokens AS (
    SELECT DISTINCT lower(trim(t)) AS t FROM batch, unnest(string_split(coalesce(regions, ''), '|')) AS u(t)
    WHERE trim(t) <> ''
)
SELECT f.prompt, f.topic, f.tags, f.regions, f.platforms FROM flat f
WHERE NOT EXISTS (
    SELECT 1 FROM unnest(string_split(coalesce(f.regions, ''), '|')) AS u(t)
    WHERE lower(trim(t)) IN (SELECT t FROM tokens)
)
UNION ALL SELECT * FROM batch
