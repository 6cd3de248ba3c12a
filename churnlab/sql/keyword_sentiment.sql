SELECT customer_id, date, text, units / 2520.0 AS sentiment_score FROM scored -- uses chain
