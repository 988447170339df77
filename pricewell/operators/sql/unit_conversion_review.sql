-- with: typed_feed, unit_weights_corrected
-- Labels with two different weights, their feed rows, and the monthly-average groups that hold one of those.
WITH affected AS (
  SELECT unit, reference_weight, unit_weight FROM unit_weights_corrected WHERE unit_weight <> reference_weight
), facts AS (
  SELECT unit AS label, commodity, market, admin2, category, year(CAST(date AS DATE)) AS y, month(CAST(date AS DATE)) AS m FROM price_feed
), clean AS (SELECT DISTINCT commodity, category, market, admin2 FROM typed_feed),
categories AS (SELECT DISTINCT commodity, category FROM clean WHERE commodity IS NOT NULL),
counties AS (SELECT DISTINCT market, admin2 FROM clean WHERE market IS NOT NULL),
groups AS (
  SELECT DISTINCT f.label, f.commodity, c.category, k.admin2, f.market, f.y, f.m
  FROM facts f JOIN affected a ON a.unit = f.label
  JOIN categories c ON c.commodity = f.commodity JOIN counties k ON k.market = f.market
)
SELECT a.unit, a.reference_weight, a.unit_weight,
  (SELECT count(*) FROM facts f WHERE f.label = a.unit) AS facts,
  (SELECT count(*) FROM groups g WHERE g.label = a.unit) AS mart_groups
FROM affected a
