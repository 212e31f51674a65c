-- Stored rows of each market's countries dated before 2026-12-15.
WITH c AS (SELECT DISTINCT market, lower(trim(x)) AS k FROM markets, unnest(countries) AS u(x))
SELECT c.market, CAST(substr(s.date, 1, 10) AS DATE) AS date, s.topic, s.platform, s.category, s.mentioned,
       s.url, s.hostname, s.domain, s.path, s.author, s.prompt, s.tags, s.country, s.region
FROM stored_citations s JOIN c ON lower(trim(s.country)) = c.k
WHERE CAST(substr(s.date, 1, 10) AS DATE) < DATE '2026-12-15'
