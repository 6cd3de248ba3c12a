SELECT customer_id, sentiment_mean, sentiment_min, sentiment_max, sentiment_recent_mean,
       sentiment_recent_mean - sentiment_mean AS sentiment_trend
FROM sentiment_customer -- uses chain
