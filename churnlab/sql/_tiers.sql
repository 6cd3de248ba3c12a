tier_cuts AS (SELECT quantile_cont(clv, 0.75) AS clv_p75, quantile_cont(expected_roi, 0.75) AS roi_p75 FROM customer_actions),
tiered AS (
  SELECT a.*,
         CASE WHEN health_segment = 'Critical' AND clv >= clv_p75 THEN 'Tier A Rescue (High CLV Critical)'
              WHEN health_segment = 'Critical' THEN 'Tier B Rescue (Critical)'
              WHEN health_segment = 'At Risk' AND sentiment_mean < -0.2 THEN 'Tier C Sentiment Recovery'
              WHEN health_segment = 'At Risk' THEN 'Tier D Retention Nurture'
              WHEN health_segment = 'Healthy' AND expected_roi >= roi_p75 THEN 'Tier E Expansion'
              ELSE 'Tier F Maintain' END AS strategic_segment
  FROM customer_actions a, tier_cuts
),
strategic_summary AS (
  SELECT strategic_segment, next_best_action, count(*) AS customers, avg(churn_probability) AS avg_churn_probability,
         avg(expected_net_value) AS avg_expected_net_value, sum(expected_net_value) AS total_expected_net_value,
         avg(final_action_cost) AS avg_action_cost
  FROM tiered GROUP BY 1, 2
),
ranked_summary AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_expected_net_value DESC, strategic_segment, next_best_action) AS INTEGER) AS value_rank
  FROM strategic_summary
),
budget_rows AS (
  SELECT *, sum(final_action_cost) OVER (ORDER BY priority_score DESC NULLS LAST, customer_id ROWS UNBOUNDED PRECEDING) AS running_cost
  FROM customer_actions WHERE expected_net_value > 0
),
budget_plan AS (
  SELECT b.budget, count(r.customer_id) AS customers_targeted, coalesce(sum(r.final_action_cost), 0.0) AS total_action_cost,
         coalesce(sum(r.expected_clv_saved), 0.0) AS expected_clv_saved, coalesce(sum(r.expected_net_value), 0.0) AS expected_net_value,
         coalesce(avg(r.expected_roi), 0.0) AS avg_expected_roi
  FROM (VALUES (5000.0), (10000.0), (25000.0), (50000.0), (100000.0)) b(budget)
  LEFT JOIN budget_rows r ON r.running_cost <= b.budget
  GROUP BY b.budget
),
action_mix AS (
  SELECT next_best_action, count(*) AS customers, sum(expected_net_value) AS total_expected_net_value,
         avg(expected_roi) AS avg_expected_roi
  FROM customer_actions GROUP BY 1
)
