SELECT coalesce(sum(expected_net_value), 0.0) AS expected_net_value, coalesce(sum(expected_clv_saved), 0.0) AS expected_clv_saved,
       coalesce(sum(intervention_cost), 0.0) AS total_action_cost FROM customer_actions -- uses chain
