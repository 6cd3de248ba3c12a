SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS customers, s.cohort_size, count(*) / s.cohort_size AS retention_share
FROM (SELECT DISTINCT customer_id, date_trunc('month', date) AS month FROM purchases WHERE customer_id IS NOT NULL) a
JOIN (SELECT customer_id, min(date_trunc('month', date)) AS cohort_month FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1) c
  USING (customer_id)
JOIN (SELECT cohort_month, count(*) AS cohort_size
      FROM (SELECT customer_id, min(date_trunc('month', date)) AS cohort_month FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1)
      GROUP BY 1) s USING (cohort_month)
GROUP BY c.cohort_month, months_since, s.cohort_size
