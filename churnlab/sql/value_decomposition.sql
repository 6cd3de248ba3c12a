SELECT health_segment, score_confidence, next_best_action, top_driver,
       CAST(grouping(health_segment, score_confidence, next_best_action, top_driver) AS INTEGER) AS level,
       count(*) AS customers, sum(expected_net_value) AS expected_net_value
FROM customer_actions GROUP BY CUBE (health_segment, score_confidence, next_best_action, top_driver) -- uses chain
