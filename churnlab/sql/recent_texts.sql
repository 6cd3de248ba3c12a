SELECT customer_id, date, text, units / 2520.0 AS sentiment_score FROM scored
WHERE date >= (SELECT d FROM latest) - INTERVAL 30 DAY -- uses chain
