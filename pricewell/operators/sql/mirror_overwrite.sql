-- The mirror holds exactly the stored tables' rows under upper-cased names.
SELECT 'DIM_COMMODITY' AS mirror_name, count(*) AS row_count FROM wh_dim_commodity
UNION ALL SELECT 'DIM_MARKET', count(*) FROM wh_dim_market
UNION ALL SELECT 'DIM_DATE', count(*) FROM wh_dim_date
UNION ALL SELECT 'FACT_PRICES', count(*) FROM wh_fact_prices
