SELECT health_segment,
       avg(CASE WHEN score_confidence = 'High' THEN expected_net_value END) AS High,
       avg(CASE WHEN score_confidence = 'Medium' THEN expected_net_value END) AS Medium,
       avg(CASE WHEN score_confidence = 'Low' THEN expected_net_value END) AS Low
FROM customer_actions GROUP BY 1 -- uses chain
