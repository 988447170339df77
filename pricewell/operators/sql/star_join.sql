-- Every fact joined to its date, market and commodity rows by name and date.
SELECT
  f.fact_id, f.date_key, d.year, d.month, d.day, d.month_name,
  c.commodity_id, c.commodity_name, c.category, c.unit,
  m.market_id, m.market_name, m.region, m.county,
  f.price_value, f.unit_weight, f.price_per_kg
FROM wh_fact_prices f
JOIN wh_dim_date d ON f.date_key = d.date_key
JOIN wh_dim_market m ON f.market_name = m.market_name
JOIN wh_dim_commodity c ON f.commodity_name = c.commodity_name
