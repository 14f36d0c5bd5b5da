-- Stored audits of user_0007 whose file name contains 'loan' (any case) and that pass.
SELECT result_id, file_name, metrics.fairness_score AS fairness_score, metrics.verdict AS verdict,
       protected_column, target_column, rows, created_at
FROM audit_records
WHERE user_name = 'user_0007' AND contains(lower(file_name), 'loan') AND (metrics.verdict IS NOT NULL AND metrics.verdict <> '' AND NOT contains(lower(metrics.verdict), 'high'))
