-- Which of two audits has DI nearer 1, and by how many points.
WITH rec AS (SELECT result_id, coalesce(metrics.disparate_impact, 0.0) AS di FROM audit_records),
x AS (
  SELECT c.request_id, c.first_id, c.second_id, a.di AS d1, b.di AS d2, a.result_id IS NOT NULL AS f1, b.result_id IS NOT NULL AS f2
  FROM audit_comparisons c LEFT JOIN rec a ON a.result_id = c.first_id LEFT JOIN rec b ON b.result_id = c.second_id
)
SELECT request_id, f1 AND f2 AS found,
       list_concat(CASE WHEN f1 THEN []::VARCHAR[] ELSE [first_id] END, CASE WHEN f2 THEN []::VARCHAR[] ELSE [second_id] END) AS missing,
       CASE WHEN f1 AND f2 THEN CASE WHEN abs(1.0 - d1) <= abs(1.0 - d2) THEN first_id ELSE second_id END END AS better_id,
       CASE WHEN f1 AND f2 THEN CASE WHEN abs(1.0 - d1) <= abs(1.0 - d2) THEN second_id ELSE first_id END END AS worse_id,
       CASE WHEN f1 AND f2 THEN d1 END AS di_first, CASE WHEN f1 AND f2 THEN d2 END AS di_second,
       CASE WHEN f1 AND f2 THEN round_even(100.0 * abs(d1 - d2) * 100, 0) / 100 + 0.0 END AS difference_pct
FROM x
