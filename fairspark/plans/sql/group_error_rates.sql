-- TPR, FPR and positive-decision rate per model and gender group at score >= 0.5.
WITH cur AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
),
lab AS (
  SELECT *,
         nullif(regexp_replace(gender, '^\s+|\s+$', '', 'g'), '') AS group_value,
         CASE lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) WHEN 'y' THEN 1 WHEN 'n' THEN 0 END AS y
  FROM cur
),
ls AS (
  SELECT * REPLACE (CASE WHEN isnan(score) THEN NULL ELSE score END AS score) FROM model_scores
  QUALIFY row_number() OVER (PARTITION BY application_id, model_id ORDER BY scored_at DESC, score_id DESC) = 1
),
s AS (
  SELECT ls.model_id, ls.application_id, ls.score, ls.decision, lab.group_value, lab.y, lab.branch_code
  FROM ls JOIN lab USING (application_id)
),
d AS (SELECT *, CASE WHEN score >= 0.5::DOUBLE THEN 1 ELSE 0 END AS dd FROM s WHERE group_value IS NOT NULL),
c AS (
  SELECT model_id, group_value, count(*) AS n, sum(dd) AS pos,
         count(*) FILTER (WHERE y = 1 AND dd = 1) AS tp, count(*) FILTER (WHERE y = 1 AND dd = 0) AS fn,
         count(*) FILTER (WHERE y = 0 AND dd = 1) AS fp, count(*) FILTER (WHERE y = 0 AND dd = 0) AS tn
  FROM d GROUP BY model_id, group_value
)
SELECT model_id, group_value, round_even((coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0)) * 10000, 0) / 10000 + 0.0 AS tpr, round_even((coalesce(CAST(fp AS DOUBLE) / nullif(fp + tn, 0), 0.0)) * 10000, 0) / 10000 + 0.0 AS fpr, round_even((coalesce(CAST(pos AS DOUBLE) / nullif(n, 0), 0.0)) * 10000, 0) / 10000 + 0.0 AS positive_rate
FROM c
