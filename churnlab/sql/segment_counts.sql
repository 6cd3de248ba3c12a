SELECT health_segment, count(DISTINCT customer_id) AS customers FROM health GROUP BY 1 -- uses chain
