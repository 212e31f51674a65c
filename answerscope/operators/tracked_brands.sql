-- Named catalog brands with ownership by flag or by owned name.
SELECT c.seq, c.market, c.name AS asset,
       coalesce(c.is_owned, false)
       OR lower(c.name) = lower(m.owned_asset)
       OR list_contains(list_transform(m.owned_aliases, lambda x: lower(x)), lower(c.name)) AS is_owned
FROM brand_catalog c JOIN markets m USING (market)
WHERE c.name IS NOT NULL AND c.name <> ''
