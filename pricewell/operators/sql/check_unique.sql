-- Key values held by two or more rows; keys with a null part are exempt.
SELECT 'wh_dim_commodity' AS table_name, 'commodity_id' AS key_columns, CAST(commodity_id AS VARCHAR) AS key_value, count(*) AS rows
FROM wh_dim_commodity WHERE commodity_id IS NOT NULL GROUP BY commodity_id HAVING count(*) > 1
UNION ALL SELECT 'wh_dim_commodity', 'commodity_name,unit', commodity_name || '|' || unit, count(*)
FROM wh_dim_commodity WHERE commodity_name IS NOT NULL AND unit IS NOT NULL GROUP BY commodity_name, unit HAVING count(*) > 1
UNION ALL SELECT 'wh_dim_market', 'market_id', CAST(market_id AS VARCHAR), count(*)
FROM wh_dim_market WHERE market_id IS NOT NULL GROUP BY market_id HAVING count(*) > 1
UNION ALL SELECT 'wh_dim_market', 'market_name,region,county', market_name || '|' || region || '|' || county, count(*)
FROM wh_dim_market WHERE market_name IS NOT NULL AND region IS NOT NULL AND county IS NOT NULL
GROUP BY market_name, region, county HAVING count(*) > 1
UNION ALL SELECT 'wh_dim_date', 'date_key', strftime(date_key, '%Y-%m-%d'), count(*)
FROM wh_dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
UNION ALL SELECT 'wh_fact_prices', 'fact_id', CAST(fact_id AS VARCHAR), count(*)
FROM wh_fact_prices WHERE fact_id IS NOT NULL GROUP BY fact_id HAVING count(*) > 1
