-- with: typed_feed
-- Markets, observations and unpriced rows per commodity and month.
SELECT commodity AS commodity_name, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  count(DISTINCT market) AS markets, count(*) AS observations,
  CAST(sum(CASE WHEN price IS NULL AND NOT price_bad THEN 1 ELSE 0 END) AS BIGINT) AS unpriced
FROM typed_feed
WHERE commodity IS NOT NULL
GROUP BY 1, 2, 3
