SELECT customer_id, health_score, health_segment, churn_probability, sentiment_mean, recency_days, frequency,
       monetary_avg, clv FROM health -- uses chain
