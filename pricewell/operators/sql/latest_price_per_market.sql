-- The most recent priced fact of each commodity in each market.
WITH priced AS (
  SELECT * FROM wh_fact_prices WHERE market_name IS NOT NULL AND commodity_name IS NOT NULL AND price_value IS NOT NULL
), last_day AS (
  SELECT market_name, commodity_name, max(date_key) AS latest_date FROM priced GROUP BY 1, 2
), on_day AS (
  SELECT p.* FROM priced p JOIN last_day l USING (market_name, commodity_name) WHERE p.date_key = l.latest_date
), best AS (
  SELECT market_name, commodity_name, max(date_key) AS latest_date, count(*) AS facts_on_date, max(price_value) AS price_value
  FROM on_day GROUP BY 1, 2
)
SELECT b.market_name, b.commodity_name, b.latest_date, b.facts_on_date, b.price_value,
  (SELECT max(o.price_per_kg) FROM on_day o WHERE o.market_name = b.market_name AND o.commodity_name = b.commodity_name
     AND o.price_value = b.price_value) AS price_per_kg
FROM best b
