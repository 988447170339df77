-- Facts whose stored price per kg differs from the staged recomputation.
SELECT * FROM (
  SELECT fact_id, price_value, unit_weight, price_per_kg AS stored_price_per_kg,
    CASE WHEN COALESCE(unit_weight, 1) = 0 THEN NULL ELSE
      CAST(CAST(sign(price_value) * ((2000 * abs(CAST(price_value * 100 AS HUGEINT)) + CAST(COALESCE(unit_weight, 1) * 1000 AS HUGEINT))
        // (2 * CAST(COALESCE(unit_weight, 1) * 1000 AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) END AS staged_price_per_kg
  FROM wh_fact_prices WHERE price_value IS NOT NULL
) WHERE stored_price_per_kg IS NULL OR staged_price_per_kg IS NULL OR stored_price_per_kg <> staged_price_per_kg
