-- with: typed_feed, cleaned_feed
-- Batch days not yet in the date dimension.
SELECT DISTINCT CAST(date_key AS DATE) AS date_key, year, month, day, month_name FROM cleaned_feed c
WHERE CAST(date_key AS DATE) > COALESCE((SELECT max(date_key) FROM wh_fact_prices), DATE '0001-01-01')
  AND NOT EXISTS (SELECT 1 FROM wh_dim_date d WHERE d.date_key = CAST(c.date_key AS DATE))
