-- Observations found in two or more export files, with the latest price text.
WITH obs AS (
  SELECT date, admin1, admin2, market, category, commodity, unit, pricetype,
    count(DISTINCT source_file) AS files,
    count(DISTINCT price) AS prices,
    min(received_at) AS first_received,
    max(received_at) AS last_received
  FROM price_feed
  GROUP BY ALL
)
SELECT o.*,
  (SELECT max(p.price) FROM price_feed p
    WHERE p.date IS NOT DISTINCT FROM o.date AND p.admin1 IS NOT DISTINCT FROM o.admin1
      AND p.admin2 IS NOT DISTINCT FROM o.admin2 AND p.market IS NOT DISTINCT FROM o.market
      AND p.category IS NOT DISTINCT FROM o.category AND p.commodity IS NOT DISTINCT FROM o.commodity
      AND p.unit IS NOT DISTINCT FROM o.unit AND p.pricetype IS NOT DISTINCT FROM o.pricetype
      AND p.received_at = o.last_received) AS last_price
FROM obs o
WHERE o.files >= 2
