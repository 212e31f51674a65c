-- Latest stored date per market across its countries, legacy rows included.
WITH labels AS (SELECT lower(trim(region)) AS lk, min(region) AS label FROM region_map GROUP BY 1),
s AS (SELECT *, trim(country) AS c_, trim(region) AS r_ FROM stored_citations),
g AS (
    SELECT s.date,
           CASE WHEN s.c_ <> '' THEN s.c_
                WHEN s.r_ IS NULL OR s.r_ = '' OR l.label IS NOT NULL THEN NULL
                ELSE s.r_ END AS country
    FROM s LEFT JOIN labels l ON lower(s.r_) = l.lk
), mc AS (SELECT DISTINCT market, c AS country FROM markets, unnest(countries) AS u(c))
SELECT mc.market, max(CAST(substr(g.date, 1, 10) AS DATE)) AS watermark
FROM g JOIN mc USING (country) GROUP BY mc.market
