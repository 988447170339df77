-- Variation of monthly prices per kg over the twelve calendar months up to each month.
WITH monthly AS (
  SELECT commodity_name, market_name, date_trunc('month', date_key)::DATE AS month_start,
    CAST((2 * CAST(sum(price_per_kg) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38, 0)) / 100 AS average_price
  FROM wh_fact_prices
  WHERE commodity_name IS NOT NULL AND market_name IS NOT NULL AND price_per_kg IS NOT NULL
  GROUP BY ALL
), varied AS (
  SELECT a.commodity_name, a.market_name, a.month_start, CAST(a.average_price AS DECIMAL(12, 2)) AS average_price,
    count(*)::INTEGER AS months,
    round(stddev_samp(b.average_price) / nullif(avg(b.average_price), 0), 6) AS variation
  FROM monthly a JOIN monthly b ON a.commodity_name = b.commodity_name AND a.market_name = b.market_name
    AND b.month_start BETWEEN a.month_start - INTERVAL 11 MONTH AND a.month_start
  GROUP BY ALL
)
SELECT *, variation > 0.3 AS unstable FROM varied
