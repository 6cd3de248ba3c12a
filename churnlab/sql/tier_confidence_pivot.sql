SELECT strategic_segment,
       coalesce(avg(CASE WHEN score_confidence = 'High' THEN expected_net_value END), 0.0) AS High,
       coalesce(avg(CASE WHEN score_confidence = 'Medium' THEN expected_net_value END), 0.0) AS Medium,
       coalesce(avg(CASE WHEN score_confidence = 'Low' THEN expected_net_value END), 0.0) AS Low
FROM tiered GROUP BY 1 -- uses chain, tiers
