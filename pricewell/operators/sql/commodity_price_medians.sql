-- with: typed_feed
-- Per commodity: price counts by kind and the exact median used as the fill value.
SELECT
  commodity,
  count(price) AS known,
  CAST(sum(CASE WHEN price IS NULL AND NOT price_bad THEN 1 ELSE 0 END) AS BIGINT) AS missing,
  CAST(sum(CASE WHEN price_bad THEN 1 ELSE 0 END) AS BIGINT) AS bad,
  median(price) AS median_price,
  COALESCE(median(price), 0.0) AS fill_value
FROM typed_feed
WHERE commodity IS NOT NULL
GROUP BY commodity
