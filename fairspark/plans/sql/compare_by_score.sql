-- Which of the requester's two audits has the higher fairness score.
WITH rec AS (SELECT result_id, user_name, coalesce(metrics.fairness_score, 0.0) AS sc FROM audit_records),
x AS (
  SELECT c.request_id, c.first_id, c.second_id, a.sc AS s1, b.sc AS s2,
         CASE WHEN a.result_id IS NULL THEN 'not_found' WHEN a.user_name <> c.user_name THEN 'forbidden'
              WHEN b.result_id IS NULL THEN 'not_found' WHEN b.user_name <> c.user_name THEN 'forbidden' ELSE 'ok' END AS status
  FROM audit_comparisons c LEFT JOIN rec a ON a.result_id = c.first_id LEFT JOIN rec b ON b.result_id = c.second_id
)
SELECT request_id, status, CASE WHEN status = 'ok' THEN s1 END AS score_first, CASE WHEN status = 'ok' THEN s2 END AS score_second,
       CASE WHEN status = 'ok' THEN CASE WHEN s1 >= s2 THEN first_id ELSE second_id END END AS better_id,
       CASE WHEN status = 'ok' THEN round_even(abs(s1 - s2) * 100, 0) / 100 + 0.0 END AS delta
FROM x
