SELECT customer_id, health_segment, health_score, churn_probability, clv, score_confidence, intervention_cost,
       expected_clv_saved, expected_net_value, expected_roi, next_best_action, top_driver, final_action_cost, priority_score,
       monetary_total AS total_spend, frequency AS purchases
FROM customer_actions -- uses chain
