-- Staging view: decimal price, default weight, price per kg recomputed exactly
-- from the rounded decimals (rounded half away from zero; null for a zero weight).
SELECT
  date_key,
  commodity_name,
  market_name,
  CAST(replace(CAST(price_value AS VARCHAR), ',', '') AS DECIMAL(12,2)) AS price_numeric,
  COALESCE(unit_weight, CAST(1 AS DECIMAL(10,3))) AS unit_weight,
  CASE WHEN COALESCE(unit_weight, 1) = 0 THEN NULL ELSE
    CAST(CAST(sign(price_value) * ((2000 * abs(CAST(price_value * 100 AS HUGEINT)) + CAST(COALESCE(unit_weight, 1) * 1000 AS HUGEINT))
      // (2 * CAST(COALESCE(unit_weight, 1) * 1000 AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) END AS price_per_kg,
  created_at AS load_timestamp
FROM wh_fact_prices
WHERE price_value IS NOT NULL
