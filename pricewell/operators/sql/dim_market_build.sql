-- with: typed_feed, cleaned_feed
-- Distinct market tuples of the cleaned feed.
SELECT DISTINCT market_name, region, county FROM cleaned_feed
