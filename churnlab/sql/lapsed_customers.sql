SELECT customer_id, last_purchase, recency_days, monetary_total,
       row_number() OVER (ORDER BY monetary_total DESC, customer_id ASC) AS spend_rank
FROM rfm WHERE recency_days > 90 -- uses chain
