SELECT b.budget, count(r.customer_id) AS customers, coalesce(sum(r.expected_net_value), 0.0) AS targeted_net_value
FROM (SELECT CAST(range AS DOUBLE) AS budget FROM range(5000, 100001, 5000)) b
LEFT JOIN (SELECT *, sum(final_action_cost) OVER (ORDER BY priority_score DESC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_cost
           FROM customer_actions) r ON r.cum_cost <= b.budget
GROUP BY b.budget -- uses chain
