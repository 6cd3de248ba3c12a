SELECT count(DISTINCT customer_id) AS total_customers, sum(expected_clv_saved) AS expected_clv_saved,
       sum(expected_net_value) AS expected_net_value, avg(expected_roi) AS avg_expected_roi
FROM customer_value -- uses chain
