-- with: typed_feed, cleaned_feed
-- One row per observed day of the cleaned feed.
SELECT DISTINCT CAST(date_key AS DATE) AS date_key, year, month, day, month_name FROM cleaned_feed
