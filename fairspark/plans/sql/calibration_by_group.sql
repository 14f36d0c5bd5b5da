-- Per model, gender group and score decile: mean score against the observed approval rate.
WITH cur AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
),
lab AS (
  SELECT application_id,
         nullif(regexp_replace(gender, '^\s+|\s+$', '', 'g'), '') AS group_value,
         CASE lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) WHEN 'y' THEN 1 WHEN 'n' THEN 0 END AS y
  FROM cur
),
ls AS (
  SELECT * REPLACE (CASE WHEN isnan(score) THEN NULL ELSE score END AS score) FROM model_scores
  QUALIFY row_number() OVER (PARTITION BY application_id, model_id ORDER BY scored_at DESC, score_id DESC) = 1
),
s AS (
  SELECT model_id, group_value, y, score,
         1 + (10 * (rank() OVER (PARTITION BY model_id ORDER BY score) - 1)) // count(*) OVER (PARTITION BY model_id) AS decile
  FROM ls JOIN lab USING (application_id) WHERE y IS NOT NULL AND score IS NOT NULL
),
g AS (
  SELECT model_id, group_value, CAST(decile AS INTEGER) AS decile, count(*) AS n, avg(score) AS mean_score, avg(y) AS approval_rate
  FROM s WHERE group_value IS NOT NULL GROUP BY ALL
)
SELECT *, approval_rate - mean_score AS gap,
       sum(n * abs(approval_rate - mean_score)) OVER (PARTITION BY model_id, group_value) / sum(n) OVER (PARTITION BY model_id, group_value) AS calibration_gap
FROM g
