SELECT (SELECT strategic_segment FROM ranked_summary WHERE value_rank = 1) AS top_strategic_segment,
       (SELECT budget FROM budget_plan ORDER BY expected_net_value DESC, budget LIMIT 1) AS best_budget,
       (SELECT next_best_action FROM action_mix ORDER BY total_expected_net_value DESC, next_best_action LIMIT 1) AS top_action
-- uses chain, tiers
