-- Each scored application decided with its (model, gender group) optimised threshold.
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
base AS (SELECT model_id, CAST(count(*) FILTER (WHERE score >= 0.5::DOUBLE) AS DOUBLE) / count(*) AS b FROM s GROUP BY model_id),
grid AS (SELECT unnest([0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90]::DOUBLE[]) AS t),
gr AS (
  SELECT s.model_id, s.group_value, grid.t, CAST(count(*) FILTER (WHERE s.score >= grid.t) AS DOUBLE) / count(*) AS rate
  FROM s, grid WHERE s.group_value IS NOT NULL GROUP BY s.model_id, s.group_value, grid.t
),
opt AS (
  SELECT gr.model_id, gr.group_value, arg_min(gr.t, (abs(gr.rate - base.b), gr.t)) AS threshold,
         arg_min(gr.rate, (abs(gr.rate - base.b), gr.t)) AS rate, any_value(base.b) AS b
  FROM gr JOIN base USING (model_id) GROUP BY gr.model_id, gr.group_value
),
thr AS (
  SELECT s.*, coalesce(opt.threshold, 0.5::DOUBLE) AS threshold_used,
         CASE WHEN s.score >= coalesce(opt.threshold, 0.5::DOUBLE) THEN 1 ELSE 0 END AS thr_decision
  FROM s LEFT JOIN opt ON opt.model_id = s.model_id AND opt.group_value = s.group_value
)
SELECT model_id, application_id, group_value, score, threshold_used AS threshold, thr_decision AS decision FROM thr
