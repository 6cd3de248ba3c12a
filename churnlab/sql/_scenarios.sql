scen AS (
  SELECT s.scenario, round_even(coalesce(sum(r.expected_net_value), 0.0) * 100, 0) / 100 AS expected_net_value
  FROM (VALUES ('Top 5%', 5), ('Top 10%', 10), ('Top 20%', 20)) s(scenario, pct)
  LEFT JOIN (
    SELECT *, row_number() OVER (ORDER BY priority_score DESC NULLS LAST, customer_id) AS rn, count(*) OVER () AS n
    FROM customer_actions WHERE expected_net_value > 0
  ) r ON r.rn <= greatest(1, (r.n * s.pct) // 100)
  GROUP BY s.scenario
)
