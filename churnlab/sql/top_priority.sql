SELECT CAST(row_number() OVER (ORDER BY priority_score DESC NULLS LAST, customer_id) AS INTEGER) AS priority_rank,
       customer_id, health_segment, next_best_action, top_driver, expected_net_value, priority_score
FROM customer_actions ORDER BY priority_score DESC NULLS LAST, customer_id LIMIT 20 -- uses chain
