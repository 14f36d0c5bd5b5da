-- Reject-option classification near the 0.5 boundary (margin 0.15).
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
bd AS (SELECT *, CASE WHEN score >= 0.5::DOUBLE THEN 1 ELSE 0 END AS baseline FROM s),
rr AS (SELECT model_id, group_value, avg(baseline) AS r FROM bd WHERE group_value IS NOT NULL GROUP BY model_id, group_value),
rp AS (
  SELECT model_id, arg_min(group_value, (-r, group_value)) AS priv, arg_min(group_value, (r, group_value)) AS unpriv, min(r) < max(r) AS differs
  FROM rr GROUP BY model_id
),
rej AS (
  SELECT bd.*,
         CASE WHEN bd.score IS NOT NULL AND abs(bd.score - 0.5::DOUBLE) <= 0.15::DOUBLE AND coalesce(rp.differs, false) AND bd.group_value = rp.unpriv THEN 1
              WHEN bd.score IS NOT NULL AND abs(bd.score - 0.5::DOUBLE) <= 0.15::DOUBLE AND coalesce(rp.differs, false) AND bd.group_value = rp.priv THEN 0
              ELSE bd.baseline END AS rej_decision
  FROM bd LEFT JOIN rp USING (model_id)
)
SELECT model_id, application_id, group_value, baseline, rej_decision AS decision FROM rej
