-- Per-market override key to category, last line winning.
WITH k AS (
    SELECT market, line, rtrim(lower(trim(replace(domain, chr(65279), ''))), '.') AS domain_key,
           trim(category) AS category
    FROM domain_overrides
)
SELECT market, domain_key, arg_max(category, line) AS category
FROM k WHERE domain_key IS NOT NULL AND domain_key <> ''
GROUP BY market, domain_key
