-- with: typed_feed, cleaned_feed
-- Batch market tuples whose key (text, null as '') is not stored.
SELECT DISTINCT market_name, region, county FROM cleaned_feed c
WHERE CAST(date_key AS DATE) > COALESCE((SELECT max(date_key) FROM wh_fact_prices), DATE '0001-01-01')
  AND NOT EXISTS (SELECT 1 FROM wh_dim_market m
    WHERE COALESCE(m.market_name, '') = COALESCE(c.market_name, '') AND COALESCE(m.region, '') = COALESCE(c.region, '')
      AND COALESCE(m.county, '') = COALESCE(c.county, ''))
