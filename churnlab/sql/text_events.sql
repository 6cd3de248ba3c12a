SELECT customer_id, date, text FROM text_events -- uses chain
