SELECT 'TW-' || author_id AS customer_id, CAST(created_at AS DATE) AS date, 'twitter' AS platform, text FROM inbound -- uses tweets
