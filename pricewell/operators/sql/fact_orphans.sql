-- Facts the name-based star join drops, with the dimension they miss.
SELECT * FROM (
  SELECT f.fact_id, f.date_key, f.commodity_name, f.market_name,
    NOT EXISTS (SELECT 1 FROM wh_dim_date d WHERE d.date_key = f.date_key) AS missing_date,
    NOT EXISTS (SELECT 1 FROM wh_dim_commodity c WHERE c.commodity_name = f.commodity_name) AS missing_commodity,
    NOT EXISTS (SELECT 1 FROM wh_dim_market m WHERE m.market_name = f.market_name) AS missing_market
  FROM wh_fact_prices f
) WHERE missing_date OR missing_commodity OR missing_market
