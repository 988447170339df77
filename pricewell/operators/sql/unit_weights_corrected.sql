-- The unit list with the corrected weight (grams and millilitres right after the
-- first number) beside the loader's weight.
SELECT unit, count(*) AS rows,
  CASE
    WHEN unit IS NULL THEN 1.0
    WHEN contains(upper(unit), 'KG') THEN n
    WHEN regexp_matches(upper(unit), '^[^0-9]*[0-9]+\.?[0-9]*\s*(G|ML)([^A-Z]|$)') THEN n / 1000.0
    ELSE n END AS unit_weight,
  CASE
    WHEN unit IS NULL THEN 1.0
    WHEN contains(upper(unit), 'KG') OR upper(unit) = 'L' THEN n
    WHEN contains(upper(unit), ' G') OR contains(upper(unit), 'ML ') THEN n / 1000.0
    ELSE n END AS reference_weight
FROM (
  SELECT unit, COALESCE(TRY_CAST(NULLIF(regexp_extract(upper(unit), '(\d+\.?\d*)', 1), '') AS DOUBLE), 1.0) AS n
  FROM price_feed
)
GROUP BY unit, n
