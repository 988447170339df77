-- Market names stored for two or more locations, with their fact counts.
SELECT n.market_name, n.locations, n.dim_rows, COALESCE(f.facts, 0) AS facts
FROM (
  SELECT market_name, count(DISTINCT (region, county)) AS locations, count(*) AS dim_rows
  FROM wh_dim_market WHERE market_name IS NOT NULL GROUP BY market_name
) n
LEFT JOIN (SELECT market_name, count(*) AS facts FROM wh_fact_prices GROUP BY market_name) f ON f.market_name = n.market_name
WHERE n.locations > 1
