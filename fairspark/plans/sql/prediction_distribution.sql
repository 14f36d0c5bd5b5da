-- Approval share per model and gender group with the model's decision gap and decision DI.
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
g AS (
  SELECT model_id, group_value, count(*) FILTER (WHERE decision = 1) AS positives, count(*) AS size,
         round_even((CAST(count(*) FILTER (WHERE decision = 1) AS DOUBLE) / count(*)) * 10000, 0) / 10000 + 0.0 AS positive_rate
  FROM s WHERE decision IS NOT NULL AND group_value IS NOT NULL GROUP BY model_id, group_value
),
m AS (
  SELECT model_id, round_even((max(positive_rate) - min(positive_rate)) * 10000, 0) / 10000 + 0.0 AS gap,
         CASE WHEN max(positive_rate) = 0 THEN 0.0 ELSE round_even((min(positive_rate) / max(positive_rate)) * 10000, 0) / 10000 + 0.0 END AS predicted_di
  FROM g GROUP BY model_id
)
SELECT g.model_id, g.group_value, g.positives, g.size, g.positive_rate, m.gap, m.gap <= 0.1 AS gap_passed,
       m.predicted_di, m.predicted_di >= 0.8 AS di_passed
FROM g JOIN m USING (model_id)
