-- The landed feed read by column name: missing-value tokens become null, the
-- date is parsed, and the price is a number only when its text is one.
SELECT
  CAST(date AS DATE) AS date,
  CASE WHEN admin1 IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE admin1 END AS admin1,
  CASE WHEN admin2 IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE admin2 END AS admin2,
  CASE WHEN market IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE market END AS market,
  CASE WHEN category IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE category END AS category,
  CASE WHEN commodity IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE commodity END AS commodity,
  CASE WHEN unit IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE unit END AS unit,
  CASE WHEN regexp_matches(CAST(price AS VARCHAR), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
       THEN TRY_CAST(regexp_replace(CAST(price AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
  COALESCE(price IS NOT NULL
    AND CAST(price AS VARCHAR) NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
    AND NOT regexp_matches(CAST(price AS VARCHAR), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'), FALSE) AS price_bad
FROM price_feed
