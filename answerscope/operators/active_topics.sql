-- Active topics per market, or disabled ones when a market has no active topic.
WITH t AS (
    SELECT DISTINCT market, name AS topic,
           CASE WHEN status = 'active' OR status IS NULL THEN 'active'
                WHEN status = 'disabled' THEN 'disabled' END AS s
    FROM topics WHERE name IS NOT NULL AND name <> ''
), h AS (
    SELECT market, bool_or(s = 'active') AS has_active FROM t WHERE s IS NOT NULL GROUP BY market
)
SELECT DISTINCT t.market, t.topic, t.s AS status_used
FROM t JOIN h USING (market)
WHERE t.s = CASE WHEN h.has_active THEN 'active' ELSE 'disabled' END
