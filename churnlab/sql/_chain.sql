priced_purchases AS (
  SELECT customer_id, date,
         CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(28, 9)) AS spend
  FROM purchases WHERE customer_id IS NOT NULL
),
rfm AS (
  SELECT customer_id, max(date) AS last_purchase, count(spend) AS frequency,
         CAST(coalesce(sum(spend), 0) AS DOUBLE) AS monetary_total,
         CASE WHEN count(spend) > 0 THEN CAST(sum(spend) AS DOUBLE) / CAST(count(spend) AS DOUBLE) END AS monetary_avg,
         CAST(date_diff('day', max(date), DATE '2026-03-01') AS INTEGER) AS recency_days
  FROM priced_purchases GROUP BY customer_id
),
ticket_stats AS (
  SELECT customer_id,
         count(CASE WHEN text IS NOT NULL AND text <> '' THEN 1 END) AS ticket_volume,
         avg(CASE WHEN isnan(resolution_time_hours) THEN NULL ELSE resolution_time_hours END) AS resolution_time_avg
  FROM support_tickets WHERE customer_id IS NOT NULL GROUP BY customer_id
),
mention_counts AS (
  SELECT customer_id, count(CASE WHEN text IS NOT NULL AND text <> '' THEN 1 END) AS social_mentions_count
  FROM social_mentions WHERE customer_id IS NOT NULL GROUP BY customer_id
),
rfm_base AS (
  SELECT r.*, coalesce(t.ticket_volume, 0) AS ticket_volume,
         coalesce(t.resolution_time_avg, 0.0) AS resolution_time_avg,
         coalesce(m.social_mentions_count, 0) AS social_mentions_count
  FROM rfm r LEFT JOIN ticket_stats t USING (customer_id) LEFT JOIN mention_counts m USING (customer_id)
),
text_events AS (
  SELECT customer_id, date, text FROM support_tickets
  UNION ALL
  SELECT customer_id, date, text FROM social_mentions
),
keyword_hits AS (
  SELECT customer_id, date, text,
         coalesce(contains(lower(text), 'great')::INT, 0) + coalesce(contains(lower(text), 'satisfied')::INT, 0)
       + coalesce(contains(lower(text), 'quickly')::INT, 0) + coalesce(contains(lower(text), 'fast')::INT, 0)
       + coalesce(contains(lower(text), 'solved')::INT, 0) AS p,
         coalesce(contains(lower(text), 'terrible')::INT, 0) + coalesce(contains(lower(text), 'slow')::INT, 0)
       + coalesce(contains(lower(text), 'unresolved')::INT, 0) + coalesce(contains(lower(text), 'disappointed')::INT, 0)
       + coalesce(contains(lower(text), 'bugs')::INT, 0) AS n
  FROM text_events
),
scored AS (
  SELECT customer_id, date, text,
         CAST(CASE WHEN p + n = 0 THEN 0 ELSE (p - n) * (2520 // (p + n)) END AS BIGINT) AS units
  FROM keyword_hits
),
latest AS (SELECT max(date) AS d FROM text_events),
sentiment_agg AS (
  SELECT customer_id, sum(units) AS s, count(*) AS c,
         min(units) / 2520.0 AS sentiment_min, max(units) / 2520.0 AS sentiment_max,
         sum(CASE WHEN date >= (SELECT d FROM latest) - INTERVAL 30 DAY THEN units END) AS rs,
         count(CASE WHEN date >= (SELECT d FROM latest) - INTERVAL 30 DAY THEN 1 END) AS rc
  FROM scored WHERE customer_id IS NOT NULL GROUP BY customer_id
),
sentiment_customer AS (
  SELECT customer_id,
         CAST(s AS DOUBLE) / (2520.0 * c) AS sentiment_mean,
         CAST(sentiment_min AS DOUBLE) AS sentiment_min, CAST(sentiment_max AS DOUBLE) AS sentiment_max,
         CASE WHEN rc > 0 THEN CAST(rs AS DOUBLE) / (2520.0 * rc) ELSE CAST(s AS DOUBLE) / (2520.0 * c) END AS sentiment_recent_mean
  FROM sentiment_agg
),
joined AS (
  SELECT b.*, coalesce(s.sentiment_mean, 0.0) AS sentiment_mean, coalesce(s.sentiment_min, 0.0) AS sentiment_min,
         coalesce(s.sentiment_max, 0.0) AS sentiment_max, coalesce(s.sentiment_recent_mean, 0.0) AS sentiment_recent_mean,
         coalesce(s.sentiment_recent_mean - s.sentiment_mean, 0.0) AS sentiment_trend
  FROM rfm_base b LEFT JOIN sentiment_customer s USING (customer_id)
),
churn_rate AS (
  SELECT greatest(coalesce(avg(CASE WHEN recency_days > 90 AND sentiment_mean < -0.15 THEN 1.0 ELSE 0.0 END), 0.0), 0.03) AS churn_rate
  FROM joined
),
features AS (
  SELECT customer_id, last_purchase, frequency, monetary_total, coalesce(monetary_avg, 0.0) AS monetary_avg,
         recency_days, ticket_volume, resolution_time_avg, social_mentions_count,
         sentiment_mean, sentiment_min, sentiment_max, sentiment_recent_mean, sentiment_trend,
         CASE WHEN monetary_avg IS NULL THEN 0.0 ELSE greatest(monetary_avg, 1.0) END AS avg_purchase_value,
         greatest(frequency, 1) AS purchase_frequency,
         CASE WHEN monetary_avg IS NULL THEN 0.0
              ELSE greatest(monetary_avg, 1.0) * greatest(frequency, 1) / (SELECT churn_rate FROM churn_rate) END AS clv,
         CAST(CASE WHEN (recency_days > 90 AND sentiment_mean < -0.10) OR (recency_days > 110 AND ticket_volume > 5)
                   THEN 1 ELSE 0 END AS INTEGER) AS churned
  FROM joined
),
scored_customers AS (
  SELECT *, least(greatest(0.05 + least(greatest(recency_days, 0), 365) / 730.0 - 0.3 * sentiment_mean + 0.02 * ticket_volume,
                           0.01), 0.99) AS churn_probability
  FROM features
),
mm AS (
  SELECT min(recency_days) AS r0, max(recency_days) AS r1, min(frequency) AS f0, max(frequency) AS f1,
         min(monetary_avg) AS m0, max(monetary_avg) AS m1, min(sentiment_mean) AS s0, max(sentiment_mean) AS s1
  FROM scored_customers
),
health_raw AS (
  SELECT c.*,
         100.0 * (0.4 * (1.0 - churn_probability)
                  + 0.3 * (CASE WHEN s1 = s0 THEN 0.5 ELSE (sentiment_mean - s0) / (s1 - s0) END)
                  + 0.3 * (0.4 * (1.0 - (CASE WHEN r1 = r0 THEN 0.5 ELSE (recency_days - r0) / (r1 - r0) END))
                           + 0.3 * (CASE WHEN f1 = f0 THEN 0.5 ELSE (frequency - f0) / (f1 - f0) END)
                           + 0.3 * (CASE WHEN m1 = m0 THEN 0.5 ELSE (monetary_avg - m0) / (m1 - m0) END))) AS raw_score
  FROM scored_customers c, mm
),
health AS (
  SELECT *, round_even(raw_score * 100.0, 0) / 100.0 AS health_score,
         CASE WHEN round_even(raw_score * 100.0, 0) / 100.0 >= 70 THEN 'Healthy'
              WHEN round_even(raw_score * 100.0, 0) / 100.0 >= 40 THEN 'At Risk' ELSE 'Critical' END AS health_segment
  FROM health_raw
),
volume_cuts AS (
  SELECT quantile_cont(ticket_volume + social_mentions_count + frequency, 0.33) AS q33,
         quantile_cont(ticket_volume + social_mentions_count + frequency, 0.66) AS q66
  FROM health
),
value_base AS (
  SELECT h.*,
         CASE health_segment WHEN 'Critical' THEN 45.0 WHEN 'At Risk' THEN 20.0 WHEN 'Healthy' THEN 8.0 ELSE 15.0 END AS intervention_cost,
         least(greatest((CASE health_segment WHEN 'Critical' THEN 0.22 WHEN 'At Risk' THEN 0.16 WHEN 'Healthy' THEN 0.06 ELSE 0.10 END)
                        + least(greatest(-0.10 * sentiment_mean, -0.05), 0.08), 0.02), 0.45) AS retention_uplift_prob,
         CASE WHEN ticket_volume + social_mentions_count + frequency >= (SELECT q66 FROM volume_cuts) THEN 'High'
              WHEN ticket_volume + social_mentions_count + frequency >= (SELECT q33 FROM volume_cuts) THEN 'Medium'
              ELSE 'Low' END AS score_confidence
  FROM health h
),
customer_value AS (
  SELECT *, churn_probability * retention_uplift_prob * clv AS expected_clv_saved,
         churn_probability * retention_uplift_prob * clv - intervention_cost AS expected_net_value,
         CASE WHEN intervention_cost > 0 THEN (churn_probability * retention_uplift_prob * clv - intervention_cost) / intervention_cost
              ELSE 0.0 END AS expected_roi
  FROM value_base
),
clv_cut AS (SELECT quantile_cont(clv, 0.75) AS clv_p75 FROM customer_value),
action_base AS (
  SELECT v.*,
         CASE WHEN health_segment = 'Critical' AND clv >= (SELECT clv_p75 FROM clv_cut) THEN 'Executive retention outreach'
              WHEN health_segment = 'Critical' THEN 'Priority support callback'
              WHEN health_segment = 'At Risk' AND sentiment_mean < -0.2 THEN 'Proactive issue resolution'
              WHEN health_segment = 'At Risk' AND recency_days > 90 THEN 'Targeted retention offer'
              WHEN health_segment = 'Healthy' AND clv >= (SELECT clv_p75 FROM clv_cut) THEN 'Upsell premium plan'
              ELSE 'Automated check-in email' END AS next_best_action,
         CASE WHEN health_segment = 'Critical' AND clv >= (SELECT clv_p75 FROM clv_cut) THEN 'High value account with critical risk'
              WHEN health_segment = 'Critical' THEN 'Critical health segment'
              WHEN health_segment = 'At Risk' AND sentiment_mean < -0.2 THEN 'Negative sentiment trend'
              WHEN health_segment = 'At Risk' AND recency_days > 90 THEN 'High recency and declining activity'
              WHEN health_segment = 'Healthy' AND clv >= (SELECT clv_p75 FROM clv_cut) THEN 'High value healthy customer'
              ELSE 'Maintain engagement' END AS action_reason,
         coalesce(nullif(array_to_string(list_slice(list_filter([
             CASE WHEN churn_probability >= 0.60 THEN 'High churn probability' END,
             CASE WHEN sentiment_mean <= -0.2 THEN 'Negative sentiment' END,
             CASE WHEN recency_days >= 90 THEN 'Low purchase recency' END,
             CASE WHEN ticket_volume >= 6 THEN 'High ticket volume' END,
             CASE WHEN social_mentions_count >= 6 THEN 'High social complaint activity' END], lambda x: x IS NOT NULL), 1, 3), '; '), ''),
             'Stable behavior') AS top_driver
  FROM customer_value v
),
action_costed AS (
  SELECT *, CASE next_best_action WHEN 'Executive retention outreach' THEN 55.0 WHEN 'Priority support callback' THEN 25.0
                 WHEN 'Proactive issue resolution' THEN 22.0 WHEN 'Targeted retention offer' THEN 18.0
                 WHEN 'Upsell premium plan' THEN 12.0 WHEN 'Automated check-in email' THEN 3.0 ELSE 10.0 END AS final_action_cost
  FROM action_base
),
action_max AS (SELECT max(expected_net_value) AS max_net, max(final_action_cost) AS max_cost FROM action_costed),
customer_actions AS (
  SELECT a.*,
         0.45 * churn_probability + 0.35 * greatest(expected_net_value, 0.0) / greatest(max_net, 1.0)
         + 0.20 * (CASE score_confidence WHEN 'High' THEN 1.0 WHEN 'Medium' THEN 0.85 WHEN 'Low' THEN 0.7 ELSE 0.8 END)
         - 0.10 * final_action_cost / greatest(max_cost, 1.0) AS priority_score
  FROM action_costed a, action_max
)
