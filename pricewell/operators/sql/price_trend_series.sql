-- Monthly price-per-kg series per commodity with change against the previous calendar month.
WITH monthly AS (
  SELECT commodity_name, CAST(date_trunc('month', date_key) AS DATE) AS month_start,
    count(price_per_kg) AS observations,
    CASE WHEN count(price_per_kg) = 0 THEN NULL ELSE
      CAST(CAST(sign(sum(price_per_kg)) * ((2 * abs(CAST(sum(price_per_kg) * 100 AS HUGEINT)) + count(price_per_kg))
        // (2 * count(price_per_kg))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_price_per_kg,
    min(price_per_kg) AS min_price_per_kg,
    max(price_per_kg) AS max_price_per_kg
  FROM wh_fact_prices
  WHERE commodity_name IS NOT NULL
  GROUP BY 1, 2
)
SELECT m.commodity_name, m.month_start, m.observations, m.avg_price_per_kg, m.min_price_per_kg, m.max_price_per_kg,
  CASE WHEN p.avg_price_per_kg IS NOT NULL AND p.avg_price_per_kg <> 0 AND m.avg_price_per_kg IS NOT NULL
    THEN 100.0 * (CAST(m.avg_price_per_kg AS DOUBLE) - CAST(p.avg_price_per_kg AS DOUBLE)) / CAST(p.avg_price_per_kg AS DOUBLE) END AS change_pct
FROM monthly m
LEFT JOIN monthly p ON p.commodity_name = m.commodity_name AND p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
