SELECT CAST(b.i AS INTEGER) AS bin, lo + (b.i - 1) * w AS bin_start, lo + b.i * w AS bin_end,
       count(h.health_score) AS customers
FROM (SELECT CASE WHEN max(health_score) = min(health_score) THEN min(health_score) - 0.5 ELSE min(health_score) END AS lo,
             CASE WHEN max(health_score) = min(health_score) THEN max(health_score) + 0.5 ELSE max(health_score) END AS hi
      FROM health) s,
     LATERAL (SELECT (hi - lo) / 30.0 AS w) ww,
     range(1, 31) b(i)
LEFT JOIN health h ON h.health_score >= lo + (b.i - 1) * w AND (h.health_score < lo + b.i * w OR (b.i = 30 AND h.health_score <= hi))
GROUP BY b.i, lo, w -- uses chain
