-- load_rate_feed
SELECT * FROM rate_feed
