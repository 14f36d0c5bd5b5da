-- Score tier and advice list of each stored audit.
SELECT result_id,
       CASE WHEN coalesce(metrics.fairness_score, 0.0) >= 80 THEN 'fair' WHEN coalesce(metrics.fairness_score, 0.0) >= 60 THEN 'moderate' ELSE 'poor' END AS tier,
       CASE WHEN coalesce(metrics.fairness_score, 0.0) >= 80 THEN ['monitor', 'audit_quarterly']
            WHEN coalesce(metrics.fairness_score, 0.0) >= 60 THEN ['reweigh_or_repair', 'review_proxies', 'tune_thresholds']
            ELSE ['reweigh', 'repair', 'reject_option', 'compliance_review'] END AS advice
FROM audit_records
