-- Stored text longer than its column allows, and decimals outside their type.
SELECT 'wh_dim_commodity' AS table_name, 'commodity_name' AS column_name, CAST(commodity_id AS VARCHAR) AS row_id, CAST(length(commodity_name) AS INTEGER) AS value_length FROM wh_dim_commodity WHERE length(commodity_name) > 100
UNION ALL SELECT 'wh_dim_commodity', 'category', CAST(commodity_id AS VARCHAR), CAST(length(category) AS INTEGER) FROM wh_dim_commodity WHERE length(category) > 50
UNION ALL SELECT 'wh_dim_commodity', 'unit', CAST(commodity_id AS VARCHAR), CAST(length(unit) AS INTEGER) FROM wh_dim_commodity WHERE length(unit) > 20
UNION ALL SELECT 'wh_dim_market', 'market_name', CAST(market_id AS VARCHAR), CAST(length(market_name) AS INTEGER) FROM wh_dim_market WHERE length(market_name) > 100
UNION ALL SELECT 'wh_dim_market', 'region', CAST(market_id AS VARCHAR), CAST(length(region) AS INTEGER) FROM wh_dim_market WHERE length(region) > 100
UNION ALL SELECT 'wh_dim_market', 'county', CAST(market_id AS VARCHAR), CAST(length(county) AS INTEGER) FROM wh_dim_market WHERE length(county) > 100
UNION ALL SELECT 'wh_dim_date', 'month_name', strftime(date_key, '%Y-%m-%d'), CAST(length(month_name) AS INTEGER) FROM wh_dim_date WHERE length(month_name) > 20
UNION ALL SELECT 'wh_fact_prices', 'commodity_name', CAST(fact_id AS VARCHAR), CAST(length(commodity_name) AS INTEGER) FROM wh_fact_prices WHERE length(commodity_name) > 100
UNION ALL SELECT 'wh_fact_prices', 'market_name', CAST(fact_id AS VARCHAR), CAST(length(market_name) AS INTEGER) FROM wh_fact_prices WHERE length(market_name) > 100
UNION ALL SELECT 'wh_fact_prices', 'price_value', CAST(fact_id AS VARCHAR), CAST(NULL AS INTEGER) FROM wh_fact_prices WHERE abs(price_value) >= 1e10
UNION ALL SELECT 'wh_fact_prices', 'price_per_kg', CAST(fact_id AS VARCHAR), CAST(NULL AS INTEGER) FROM wh_fact_prices WHERE abs(price_per_kg) >= 1e10
UNION ALL SELECT 'wh_fact_prices', 'unit_weight', CAST(fact_id AS VARCHAR), CAST(NULL AS INTEGER) FROM wh_fact_prices WHERE abs(unit_weight) >= 1e7
