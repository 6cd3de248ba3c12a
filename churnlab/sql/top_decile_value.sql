SELECT count(*) FILTER (WHERE rk <= k) AS customers, coalesce(sum(expected_net_value) FILTER (WHERE rk <= k), 0.0) AS top_decile_net_value
FROM (SELECT expected_net_value, rank() OVER (ORDER BY priority_score DESC NULLS LAST) AS rk, count(*) OVER () // 10 AS k
      FROM customer_actions) -- uses chain
