SELECT source, c.customer_id, c.date, c.text, score AS sentiment_score, count(*) AS purchases_before,
       CAST(coalesce(sum(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(28, 9))), 0) AS DOUBLE) AS spent_before,
       max(p.date) AS last_purchase
FROM (SELECT *, (p - n)::DOUBLE / (p + n) AS score, row_number() OVER () AS contact
      FROM (SELECT *, len(list_filter(['great', 'satisfied', 'quickly', 'fast', 'solved'], lambda w: contains(lower(text), w))) AS p,
                   len(list_filter(['terrible', 'slow', 'unresolved', 'disappointed', 'bugs'], lambda w: contains(lower(text), w))) AS n
            FROM (SELECT 'support_tickets' AS source, customer_id, date, text FROM support_tickets
                  UNION ALL SELECT 'social_mentions', customer_id, date, text FROM social_mentions))
      WHERE n > p) c
JOIN purchases p ON p.customer_id = c.customer_id AND p.date <= c.date
GROUP BY contact, source, c.customer_id, c.date, c.text, score
