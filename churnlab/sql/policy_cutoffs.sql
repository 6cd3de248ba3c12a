SELECT quantile_cont(clv, 0.75) AS clv_p75, quantile_cont(expected_roi, 0.75) AS roi_p75,
       quantile_cont(ticket_volume + social_mentions_count + frequency, 0.33) AS volume_q33,
       quantile_cont(ticket_volume + social_mentions_count + frequency, 0.66) AS volume_q66
FROM customer_actions -- uses chain
