-- Top 20 catalog brands per market and listed topic by lookback sentiment share.
WITH tp AS (
    SELECT DISTINCT market, name AS topic,
           CASE WHEN status = 'active' OR status IS NULL THEN 'active' WHEN status = 'disabled' THEN 'disabled' END AS s
    FROM topics WHERE name IS NOT NULL AND name <> ''
), th AS (SELECT market, bool_or(s = 'active') AS has_active FROM tp WHERE s IS NOT NULL GROUP BY market),
listed AS (
    SELECT DISTINCT tp.market, tp.topic FROM tp JOIN th USING (market)
    WHERE tp.s = CASE WHEN th.has_active THEN 'active' ELSE 'disabled' END
), cat AS (
    SELECT c.market, c.name AS asset, min(c.seq) AS seq,
           arg_min(coalesce(c.is_owned, false) OR lower(c.name) = lower(m.owned_asset)
                   OR list_contains(list_transform(m.owned_aliases, lambda x: lower(x)), lower(c.name)), c.seq) AS owned
    FROM brand_catalog c JOIN markets m USING (market)
    WHERE c.name IS NOT NULL AND c.name <> '' GROUP BY c.market, c.name
), rows_ AS (
    SELECT s.market, s.topic.name AS topic, s.asset,
           CASE WHEN s.positive_sentiment IS NULL OR s.positive_sentiment < 0 THEN NULL
                WHEN s.positive_sentiment > 1 THEN s.positive_sentiment / 100 ELSE s.positive_sentiment END AS share
    FROM sentiment_reports s WHERE s.period = 'lookback'
), r AS (
    SELECT rows_.market, rows_.topic, rows_.asset, rows_.share, cat.owned,
           row_number() OVER (PARTITION BY rows_.market, rows_.topic ORDER BY rows_.share DESC, cat.seq) AS rank
    FROM rows_ JOIN cat USING (market, asset) JOIN listed USING (market, topic)
    WHERE rows_.share IS NOT NULL
)
SELECT market, topic, CAST(rank AS INTEGER) AS rank, asset, share AS positive_sentiment, owned FROM r WHERE rank <= 20
