SELECT count(DISTINCT customer_id) AS total_customers, avg(health_score) AS avg_health_score FROM customer_actions -- uses chain
