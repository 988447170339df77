-- with: typed_feed, cleaned_feed
-- Facts of the in-memory star: one per cleaned row, measures rounded half
-- away from zero (decimal text keeps the double's shortest form).
SELECT
  CAST(date_key AS DATE) AS date_key,
  commodity_name,
  market_name,
  TRY_CAST(CAST(price_value AS VARCHAR) AS DECIMAL(12,2)) AS price_value,
  TRY_CAST(CAST(unit_weight AS VARCHAR) AS DECIMAL(10,3)) AS unit_weight,
  TRY_CAST(CAST(price_per_kg AS VARCHAR) AS DECIMAL(12,2)) AS price_per_kg
FROM cleaned_feed
