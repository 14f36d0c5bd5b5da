-- Area under the ROC curve of each model's delivered scores (Mann-Whitney, ties count one half).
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
d AS (SELECT model_id, score, y FROM s WHERE y IS NOT NULL AND score IS NOT NULL),
ps AS (SELECT model_id, score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM d GROUP BY model_id, score),
w AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_id ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM ps
),
a AS (SELECT model_id, sum(pos) AS positives, sum(neg) AS negatives, sum(pos * (below + 0.5 * neg)) AS wins FROM w GROUP BY model_id)
SELECT model_id, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN round_even((CAST(wins AS DOUBLE) / (CAST(positives AS DOUBLE) * negatives)) * 10000, 0) / 10000 + 0.0 END AS auc
FROM a
