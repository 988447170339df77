-- with: typed_feed, cleaned_feed
-- The batch-only mirror of facts: cleaned rows dated after the stored mark, unrounded.
SELECT date_key, commodity_name, market_name, unit_weight, price_value, price_per_kg
FROM cleaned_feed
WHERE CAST(date_key AS DATE) > COALESCE((SELECT max(date_key) FROM wh_fact_prices), DATE '0001-01-01')
