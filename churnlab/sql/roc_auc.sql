SELECT count(*) FILTER (WHERE churned = 1) AS positives, count(*) FILTER (WHERE churned = 0) AS negatives,
       (sum(avg_rank) FILTER (WHERE churned = 1) - count(*) FILTER (WHERE churned = 1) * (count(*) FILTER (WHERE churned = 1) + 1) / 2.0)
       / (count(*) FILTER (WHERE churned = 1) * CAST(count(*) FILTER (WHERE churned = 0) AS DOUBLE)) AS roc_auc
FROM (SELECT churned, rank() OVER (ORDER BY churn_probability) + (count(*) OVER (PARTITION BY churn_probability) - 1) / 2.0 AS avg_rank
      FROM scored_customers) -- uses chain
