-- Feed rows delivered more than once in identical form.
SELECT date, admin1, admin2, market, market_id, latitude, longitude, category, commodity, commodity_id, unit,
  priceflag, pricetype, currency, price, usdprice, source_file, received_at, count(*) AS copies
FROM price_feed
GROUP BY ALL
HAVING count(*) > 1
