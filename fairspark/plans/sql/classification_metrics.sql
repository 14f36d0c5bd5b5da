-- Per model, all groups: confusion counts, accuracy, precision, recall and F1 of delivered decisions.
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
c AS (
  SELECT model_id, count(*) AS size,
         count(*) FILTER (WHERE y = 1 AND decision = 1) AS tp, count(*) FILTER (WHERE y = 0 AND decision = 0) AS tn,
         count(*) FILTER (WHERE y = 0 AND decision = 1) AS fp, count(*) FILTER (WHERE y = 1 AND decision = 0) AS fn
  FROM s WHERE y IS NOT NULL AND decision IS NOT NULL GROUP BY model_id
),
cr AS (SELECT *, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS p_, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS r_ FROM c)
SELECT model_id, tp, fp, fn, tn, round_even((coalesce(CAST(tp + tn AS DOUBLE) / nullif(size, 0), 0.0)) * 10000, 0) / 10000 + 0.0 AS accuracy, round_even((p_) * 10000, 0) / 10000 + 0.0 AS precision, round_even((r_) * 10000, 0) / 10000 + 0.0 AS recall,
       round_even((coalesce(CAST(2 * p_ * r_ AS DOUBLE) / nullif(p_ + r_, 0), 0.0)) * 10000, 0) / 10000 + 0.0 AS f1
FROM cr
