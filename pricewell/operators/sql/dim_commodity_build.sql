-- with: typed_feed, cleaned_feed
-- Distinct commodity tuples of the cleaned feed.
SELECT DISTINCT commodity_name, category, unit FROM cleaned_feed
