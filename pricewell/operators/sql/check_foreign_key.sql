-- Facts whose non-null day has no date dimension row.
SELECT fact_id, date_key FROM wh_fact_prices f
WHERE date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_date d WHERE d.date_key = f.date_key)
