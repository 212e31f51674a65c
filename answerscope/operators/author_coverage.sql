-- Rows and filled authors of the stored citation fact per site.
WITH k AS (
    SELECT regexp_replace(
               CASE WHEN trim(hostname) <> '' THEN lower(trim(hostname))
                    WHEN url LIKE '%//%' THEN nullif(lower(regexp_extract(url, '//(?:[^/?#]*@)?([^/?#:]*)', 1)), '')
               END, '^www\.', '') AS hk,
           author
    FROM stored_citations
), s AS (
    SELECT CASE WHEN hk = 'reddit.com' OR hk LIKE '%.reddit.com' THEN 'reddit'
                WHEN hk = 'youtube.com' OR hk LIKE '%.youtube.com' OR hk = 'youtu.be' THEN 'youtube'
                WHEN hk = 'instagram.com' OR hk LIKE '%.instagram.com' THEN 'instagram'
                ELSE 'other' END AS site,
           author
    FROM k
), sites AS (SELECT * FROM (VALUES ('reddit'), ('youtube'), ('instagram'), ('other')) AS v(site))
SELECT sites.site, count(s.site) AS rows, count(CASE WHEN trim(s.author) <> '' THEN 1 END) AS filled
FROM sites LEFT JOIN s USING (site) GROUP BY sites.site
