-- Each market's rows of the stored fact by exact upgraded country.
WITH labels AS (SELECT lower(trim(region)) AS lk, min(region) AS label FROM region_map GROUP BY 1),
pairs AS (SELECT DISTINCT lower(trim(c)) AS k, region FROM region_map, unnest(countries) AS u(c) WHERE trim(c) <> ''),
lookup AS (SELECT k, min(region) AS region FROM pairs GROUP BY k),
s AS (SELECT *, trim(country) AS c_, trim(region) AS r_ FROM stored_citations),
g AS (
    SELECT s.*, l.label,
           CASE WHEN s.c_ <> '' THEN s.c_
                WHEN s.r_ IS NULL OR s.r_ = '' OR l.label IS NOT NULL THEN NULL
                ELSE s.r_ END AS gc
    FROM s LEFT JOIN labels l ON lower(s.r_) = l.lk
), up AS (
    SELECT g.date, g.topic, g.platform, g.category, g.mentioned, g.url, g.hostname, g.domain, g.path, g.author,
           g.prompt, g.tags, g.gc AS country,
           nullif(CASE WHEN g.c_ <> '' AND g.label IS NOT NULL THEN g.label ELSE lk.region END, '') AS region,
           g.load_date
    FROM g LEFT JOIN lookup lk ON lower(trim(g.gc)) = lk.k
), mc AS (SELECT DISTINCT market, c AS country FROM markets, unnest(countries) AS u(c))
SELECT mc.market, up.* FROM up JOIN mc USING (country)
