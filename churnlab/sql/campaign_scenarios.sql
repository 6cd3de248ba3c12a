SELECT s.scenario, count(r.customer_id) AS customers_targeted,
       coalesce(sum(r.final_action_cost), 0.0) AS total_action_cost,
       round_even(coalesce(sum(r.expected_clv_saved), 0.0) * 100, 0) / 100 AS expected_clv_saved,
       round_even(coalesce(sum(r.expected_net_value), 0.0) * 100, 0) / 100 AS expected_net_value,
       round_even(avg(r.expected_roi) * 10000, 0) / 10000 AS avg_expected_roi,
       round_even(avg(r.churn_probability) * 10000, 0) / 10000 AS avg_churn_probability
FROM (VALUES ('Top 5%', 5), ('Top 10%', 10), ('Top 20%', 20)) s(scenario, pct)
LEFT JOIN (
  SELECT *, row_number() OVER (ORDER BY priority_score DESC NULLS LAST, customer_id) AS rn,
         count(*) OVER () AS n
  FROM customer_actions WHERE expected_net_value > 0
) r ON r.rn <= greatest(1, (r.n * s.pct) // 100)
GROUP BY s.scenario, s.pct ORDER BY s.pct -- uses chain
