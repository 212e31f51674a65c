-- Reported positive sentiment as a 0-1 share.
SELECT seq,
       CASE WHEN positive_sentiment IS NULL OR positive_sentiment < 0 THEN NULL
            WHEN positive_sentiment > 1 THEN positive_sentiment / 100
            ELSE positive_sentiment END AS share
FROM sentiment_reports
