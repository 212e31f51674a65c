-- Load stamps as Toronto wall time: zoned values converted, naive kept, blanks stamped 2027-01-02 07:00.
SELECT date, topic, platform, category, mentioned, url, hostname, domain, path, author, prompt, tags, country, region,
       CASE WHEN load_date IS NULL OR trim(load_date) = '' THEN TIMESTAMP '2027-01-02 07:00:00'
            WHEN regexp_matches(trim(load_date), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
                THEN timezone('America/Toronto', CAST(trim(load_date) AS TIMESTAMPTZ))
            ELSE CAST(replace(trim(load_date), 'T', ' ') AS TIMESTAMP) END AS load_date
FROM stored_citations
