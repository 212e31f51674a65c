-- Rows read back from the CSV export: every value kept, empty strings as NULL.
SELECT nullif(date, '') AS date, nullif(topic, '') AS topic, nullif(platform, '') AS platform,
       nullif(category, '') AS category, nullif(mentioned, '') AS mentioned, nullif(url, '') AS url,
       nullif(hostname, '') AS hostname, nullif(domain, '') AS domain, nullif(path, '') AS path,
       nullif(author, '') AS author, nullif(prompt, '') AS prompt, nullif(tags, '') AS tags,
       nullif(country, '') AS country, nullif(region, '') AS region, nullif(load_date, '') AS load_date
FROM stored_citations
