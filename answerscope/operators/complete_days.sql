-- Answers dated before today (2027-01-01), undated ones kept, with the scan window.
SELECT answer_id, market, TRY_CAST(substr(date, 1, 10) AS DATE) AS date,
       DATE '2026-12-31' AS scan_end, DATE '2026-12-02' AS lookback_start
FROM answers
WHERE TRY_CAST(substr(date, 1, 10) AS DATE) IS NULL OR TRY_CAST(substr(date, 1, 10) AS DATE) < DATE '2027-01-01'
