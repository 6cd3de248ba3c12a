SELECT 'TW-' || author_id AS customer_id, CAST(created_at AS DATE) AS date, text, 'twitter' AS channel,
       24.0::DOUBLE AS resolution_time_hours, author_id AS author FROM inbound -- uses tweets
