-- Ownership per market and exact brand name of the daily reports.
WITH n AS (
    SELECT market, asset.name AS asset, bool_or(coalesce(asset.owned, false)) AS flag
    FROM visibility_daily WHERE asset.name IS NOT NULL GROUP BY market, asset.name
)
SELECT n.market, n.asset,
       n.flag OR lower(n.asset) = lower(m.owned_asset)
       OR list_contains(list_transform(m.owned_aliases, lambda x: lower(x)), lower(n.asset)) AS is_owned
FROM n JOIN markets m USING (market)
