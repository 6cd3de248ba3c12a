SELECT a.customer_id, a.c AS text_rows, s.sentiment_mean, s.sentiment_min, s.sentiment_max
FROM sentiment_agg a JOIN sentiment_customer s USING (customer_id) -- uses chain
