SELECT customer_id, health_segment, health_score, churn_probability, clv, intervention_cost, retention_uplift_prob,
       expected_clv_saved, expected_net_value, expected_roi, score_confidence FROM customer_value -- uses chain
