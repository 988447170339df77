-- with: typed_feed, cleaned_feed
-- (commodity, unit) pairs carrying two or more categories, one row per category.
SELECT commodity_name, unit, category, count(*) AS rows
FROM cleaned_feed c
WHERE commodity_name IS NOT NULL AND unit IS NOT NULL
  AND (SELECT count(DISTINCT COALESCE(category, chr(0)) ) FROM cleaned_feed x
       WHERE x.commodity_name = c.commodity_name AND x.unit = c.unit) > 1
GROUP BY commodity_name, unit, category
