SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp = 0 OR tp + fn = 0 OR tp = 0 THEN 0.0
            ELSE 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1
FROM (SELECT count(*) FILTER (WHERE churn_probability >= 0.5 AND churned = 1) AS tp,
             count(*) FILTER (WHERE churn_probability >= 0.5 AND churned = 0) AS fp,
             count(*) FILTER (WHERE churn_probability < 0.5 AND churned = 1) AS fn,
             count(*) FILTER (WHERE churn_probability < 0.5 AND churned = 0) AS tn
      FROM scored_customers) -- uses chain
