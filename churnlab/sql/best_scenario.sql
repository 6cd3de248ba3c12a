SELECT max(expected_net_value) AS best_net_value,
       CASE WHEN count(*) FILTER (WHERE expected_net_value = (SELECT max(expected_net_value) FROM scen)) = 1
            THEN max(scenario) FILTER (WHERE expected_net_value = (SELECT max(expected_net_value) FROM scen)) END AS best_label
FROM scen -- uses chain, scenarios
