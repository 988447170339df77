-- with: typed_feed
-- The typed feed as read by column name.
SELECT date, admin1, admin2, market, category, commodity, unit, price, price_bad FROM typed_feed
