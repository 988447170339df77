-- with: typed_feed, cleaned_feed
-- Every feed row as one cleaned observation.
SELECT * FROM cleaned_feed
