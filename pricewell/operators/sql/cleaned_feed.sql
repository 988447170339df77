-- with: typed_feed
-- One cleaned row per feed row: date parts, median-filled price, unit weight
-- under the loader's rule and price per kilogram.
SELECT
  strftime(t.date, '%Y-%m-%d') AS date_key,
  CAST(year(t.date) AS INTEGER) AS year,
  CAST(month(t.date) AS INTEGER) AS month,
  CAST(day(t.date) AS INTEGER) AS day,
  strftime(t.date, '%B') AS month_name,
  t.commodity AS commodity_name,
  t.category,
  t.unit,
  w.unit_weight,
  t.market AS market_name,
  t.admin1 AS region,
  t.admin2 AS county,
  v.price_value,
  v.price_value / CASE WHEN w.unit_weight = 0 THEN 1.0 ELSE w.unit_weight END AS price_per_kg
FROM typed_feed t
LEFT JOIN (
  SELECT commodity, median(price) AS fill
  FROM typed_feed WHERE commodity IS NOT NULL AND price IS NOT NULL GROUP BY commodity
) m ON t.commodity = m.commodity
CROSS JOIN LATERAL (
  SELECT CASE
    WHEN t.unit IS NULL THEN 1.0
    WHEN contains(upper(t.unit), 'KG') OR upper(t.unit) = 'L' THEN n.n
    WHEN contains(upper(t.unit), ' G') OR contains(upper(t.unit), 'ML ') THEN n.n / 1000.0
    ELSE n.n END AS unit_weight
  FROM (SELECT COALESCE(TRY_CAST(NULLIF(regexp_extract(upper(t.unit), '(\d+\.?\d*)', 1), '') AS DOUBLE), 1.0) AS n) n
) w
CROSS JOIN LATERAL (
  SELECT CASE
    WHEN t.price IS NOT NULL THEN t.price
    WHEN t.price_bad OR t.commodity IS NULL THEN 0.0
    ELSE COALESCE(m.fill, 0.0) END AS price_value
) v
