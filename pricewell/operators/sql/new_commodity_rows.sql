-- with: typed_feed, cleaned_feed
-- Batch commodity tuples whose (name, unit) key (text, null as '') is not stored.
SELECT DISTINCT commodity_name, category, unit FROM cleaned_feed c
WHERE CAST(date_key AS DATE) > COALESCE((SELECT max(date_key) FROM wh_fact_prices), DATE '0001-01-01')
  AND NOT EXISTS (SELECT 1 FROM wh_dim_commodity m
    WHERE COALESCE(m.commodity_name, '') = COALESCE(c.commodity_name, '') AND COALESCE(m.unit, '') = COALESCE(c.unit, ''))
