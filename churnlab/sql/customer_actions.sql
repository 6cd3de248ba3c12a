SELECT customer_id, health_segment, health_score, churn_probability, clv, expected_clv_saved, expected_net_value,
       expected_roi, score_confidence, next_best_action, action_reason, top_driver, final_action_cost, priority_score
FROM customer_actions -- uses chain
