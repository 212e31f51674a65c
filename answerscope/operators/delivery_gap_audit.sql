-- Days on which a platform delivered far fewer answers than usual.
WITH s AS (
    SELECT DISTINCT a.answer_id, a.market, nullif(trim(a.model.name, E' \t\n\r'), '') AS platform,
           TRY_CAST(substr(a.date, 1, 10) AS DATE) AS date
    FROM answers a JOIN markets m USING (market)
    WHERE a.analysis_type = 'visibility'
      AND TRY_CAST(substr(a.date, 1, 10) AS DATE) BETWEEN CAST(m.start_date AS DATE) AND DATE '2026-12-31'
), first AS (SELECT market, platform, min(date) AS first_date FROM s GROUP BY ALL),
days AS (
    SELECT market, platform, first_date, CAST(d AS DATE) AS date
    FROM first, generate_series(first_date, DATE '2026-12-31', INTERVAL 1 DAY) AS g(d)
), n AS (
    SELECT d.market, d.platform, d.first_date, d.date,
           (SELECT count(*) FROM s WHERE s.market = d.market AND s.platform IS NOT DISTINCT FROM d.platform AND s.date = d.date) AS answers
    FROM days d
), e AS (
    SELECT a.market, a.platform, a.date, a.answers,
           CASE WHEN a.date >= a.first_date + 7 THEN sum(b.answers) / 7.0 END AS expected
    FROM n a LEFT JOIN n b ON a.market = b.market AND a.platform IS NOT DISTINCT FROM b.platform
                          AND b.date BETWEEN a.date - 7 AND a.date - 1
    GROUP BY a.market, a.platform, a.first_date, a.date, a.answers
)
SELECT market, platform, date, answers, CAST(expected AS DOUBLE) AS expected, coalesce(answers < expected / 2, false) AS gap FROM e
