-- How alike the brands of consecutive answers to the same prompt are.
WITH s AS (
    SELECT DISTINCT a.answer_id, a.market, TRY_CAST(substr(a.date, 1, 10) AS DATE) AS date,
           nullif(trim(a.model.name, E' \t\n\r'), '') AS platform, nullif(trim(a.prompt.name, E' \t\n\r'), '') AS prompt,
           nullif(trim(a.region.name, E' \t\n\r'), '') AS country,
           list_sort(list_distinct(list_filter(list_transform(coalesce(a.mentions, []), lambda x: lower(trim(x))), lambda x: x <> ''))) AS names,
           list_transform(list_concat([m.owned_asset], m.owned_aliases), lambda x: lower(trim(x))) AS ours
    FROM answers a JOIN markets m USING (market)
    WHERE a.analysis_type = 'visibility'
      AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN CAST(m.start_date AS DATE) AND DATE '2026-12-31'
), p AS (
    SELECT market, platform, prompt, names, list_has_any(names, ours) AS owned,
           lag(names) OVER w AS names_before, lag(list_has_any(names, ours)) OVER w AS owned_before
    FROM s WINDOW w AS (PARTITION BY market, platform, prompt, country ORDER BY date, answer_id)
), o AS (
    SELECT *, len(list_intersect(names, names_before)) AS shared FROM p
    WHERE names_before IS NOT NULL AND len(names) + len(names_before) > 0
)
SELECT market, platform, prompt, count(*) AS pairs,
       avg(shared / (len(names) + len(names_before) - shared)) AS mean_overlap,
       count(*) FILTER (owned <> owned_before) AS owned_flips
FROM o GROUP BY market, platform, prompt
