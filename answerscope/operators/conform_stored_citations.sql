-- Stored citation strings as typed fact rows.
SELECT CAST(substr(date, 1, 10) AS DATE) AS date, coalesce(topic, '') AS topic, coalesce(platform, '') AS platform,
       nullif(category, '') AS category, nullif(mentioned, '') AS mentioned, nullif(url, '') AS url,
       nullif(hostname, '') AS hostname, nullif(domain, '') AS domain, nullif(path, '') AS path,
       nullif(author, '') AS author, nullif(prompt, '') AS prompt, nullif(tags, '') AS tags,
       nullif(country, '') AS country, nullif(region, '') AS region
FROM stored_citations
