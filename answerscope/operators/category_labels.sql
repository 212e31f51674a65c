-- Display label of each distinct citation category of the answers' detail entries.
WITH cats AS (
    SELECT DISTINCT d.citation_category AS category
    FROM answers a, unnest(a.citation_details) AS u(d)
), v AS (
    SELECT category, trim(category) AS t, replace(trim(category), '_', ' ') AS spaced FROM cats
), words AS (
    SELECT category, t, spaced, w, wi
    FROM v, unnest(string_split_regex(trim(spaced), '\s+')) WITH ORDINALITY AS u(w, wi)
    WHERE t IS NOT NULL AND t <> ''
), titled AS (
    SELECT category, wi,
           CASE WHEN lower(w) = 'pr' THEN 'PR'
                ELSE array_to_string(list_transform(range(1, length(w) + 1), lambda i:
                    CASE WHEN regexp_matches(substr(w, i, 1), '\p{L}')
                              AND (i = 1 OR NOT regexp_matches(substr(w, i - 1, 1), '\p{L}'))
                         THEN upper(substr(w, i, 1)) ELSE lower(substr(w, i, 1)) END), '') END AS tw
    FROM words
), joined AS (
    SELECT category, string_agg(tw, ' ' ORDER BY wi) AS label FROM titled GROUP BY category
)
SELECT v.category,
       CASE WHEN v.t IS NULL OR v.t = '' THEN NULL
            WHEN lower(v.spaced) IN ('institution', 'earned institutions') THEN 'Institutions'
            ELSE j.label END AS label
FROM v LEFT JOIN joined j ON j.category IS NOT DISTINCT FROM v.category
