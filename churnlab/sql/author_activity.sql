SELECT 'TW-' || author_id AS customer_id, count(tweet_id) AS interactions, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM inbound GROUP BY 1 -- uses tweets
