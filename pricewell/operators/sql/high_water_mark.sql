-- The greatest stored fact day.
SELECT max(date_key) AS mark FROM wh_fact_prices
