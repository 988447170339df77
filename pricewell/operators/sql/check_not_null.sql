-- Rows missing each required column.
SELECT 'wh_dim_commodity' AS table_name, 'commodity_id' AS column_name, CAST(count(*) - count(commodity_id) AS BIGINT) AS violations FROM wh_dim_commodity
UNION ALL SELECT 'wh_dim_commodity', 'commodity_name', CAST(count(*) - count(commodity_name) AS BIGINT) FROM wh_dim_commodity
UNION ALL SELECT 'wh_dim_market', 'market_id', CAST(count(*) - count(market_id) AS BIGINT) FROM wh_dim_market
UNION ALL SELECT 'wh_dim_market', 'market_name', CAST(count(*) - count(market_name) AS BIGINT) FROM wh_dim_market
UNION ALL SELECT 'wh_dim_date', 'date_key', CAST(count(*) - count(date_key) AS BIGINT) FROM wh_dim_date
UNION ALL SELECT 'wh_fact_prices', 'fact_id', CAST(count(*) - count(fact_id) AS BIGINT) FROM wh_fact_prices
