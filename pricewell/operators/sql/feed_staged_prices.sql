-- with: typed_feed, cleaned_feed, feed_star
-- Staging rows of a star built in memory from the raw feed, with a fixed load time.
SELECT
  date_key,
  commodity_name,
  market_name,
  price_value AS price_numeric,
  COALESCE(unit_weight, CAST(1 AS DECIMAL(10,3))) AS unit_weight,
  CASE WHEN COALESCE(unit_weight, 1) = 0 THEN NULL ELSE
    CAST(CAST(sign(price_value) * ((2000 * abs(CAST(price_value * 100 AS HUGEINT)) + CAST(COALESCE(unit_weight, 1) * 1000 AS HUGEINT))
      // (2 * CAST(COALESCE(unit_weight, 1) * 1000 AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) END AS price_per_kg,
  TIMESTAMP '2026-02-01 00:00:00' AS load_timestamp
FROM feed_star
WHERE price_value IS NOT NULL
