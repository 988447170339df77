-- Every market spelling of the feed with the market its id, or else its name and county, stands for.
WITH spellings AS (
  SELECT market_id,
    CASE WHEN market IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE market END AS market,
    CASE WHEN admin1 IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE admin1 END AS region,
    CASE WHEN admin2 IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE admin2 END AS county,
    count(*) AS rows
  FROM price_feed GROUP BY ALL
), names AS (
  SELECT market_id, trim(market) AS name FROM spellings WHERE market IS NOT NULL GROUP BY market_id, trim(market)
  QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY sum(rows) DESC, trim(market)) = 1
), regions AS (
  SELECT market_id, region FROM spellings WHERE region IS NOT NULL GROUP BY market_id, region
  QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY sum(rows) DESC, region) = 1
), counties AS (
  SELECT market_id, county FROM spellings WHERE county IS NOT NULL GROUP BY market_id, county
  QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY sum(rows) DESC, county) = 1
), masters AS (
  SELECT i.market_id AS id, n.name, r.region, c.county
  FROM (SELECT DISTINCT market_id FROM spellings WHERE market_id IS NOT NULL) i
  LEFT JOIN names n USING (market_id) LEFT JOIN regions r USING (market_id) LEFT JOIN counties c USING (market_id)
), matched AS (
  SELECT s.market_id, s.market, s.region, s.county, s.rows, count(m.id) AS n, min(m.id) AS id
  FROM spellings s LEFT JOIN masters m ON CASE WHEN s.market_id IS NOT NULL THEN m.id = s.market_id
    ELSE lower(trim(s.market)) = lower(m.name) AND (s.county IS NULL OR s.county = m.county) END
  GROUP BY ALL
)
SELECT s.market_id, s.market, s.region, s.county, s.rows, m.id, m.name, m.region, m.county
FROM matched s LEFT JOIN masters m ON s.n = 1 AND m.id = s.id
