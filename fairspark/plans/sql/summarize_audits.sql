-- Per owner: audits, mean fairness score (null as 0) and passing audits.
SELECT user_name, count(*) AS audits, avg(coalesce(metrics.fairness_score, 0.0)) AS mean_score,
       count(*) FILTER (WHERE (metrics.verdict IS NOT NULL AND metrics.verdict <> '' AND NOT contains(lower(metrics.verdict), 'high'))) AS passing
FROM audit_records GROUP BY user_name
