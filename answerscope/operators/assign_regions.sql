-- Region of each distinct trimmed country name seen in answers.
WITH pairs AS (
    SELECT DISTINCT lower(trim(c)) AS k, region FROM region_map, unnest(countries) AS u(c) WHERE trim(c) <> ''
), lookup AS (SELECT k, min(region) AS region FROM pairs GROUP BY k)
SELECT DISTINCT trim(a.region.name) AS country, l.region
FROM answers a JOIN lookup l ON lower(trim(a.region.name)) = l.k
WHERE trim(a.region.name) <> ''
