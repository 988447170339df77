-- After emptying, each of the four star tables holds no row.
SELECT 'dim_commodity' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_market', CAST(0 AS BIGINT)
UNION ALL SELECT 'dim_date', CAST(0 AS BIGINT)
UNION ALL SELECT 'fact_prices', CAST(0 AS BIGINT)
