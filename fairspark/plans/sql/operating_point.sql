-- Each model's best legal threshold from the sweep against the default threshold 0.5.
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
grid AS (SELECT CAST(k AS INTEGER) AS k, 0.05::DOUBLE + k * ((0.95::DOUBLE - 0.05::DOUBLE) / 32) AS t FROM range(0, 33) r(k)),
ev AS (SELECT s.model_id, s.group_value, s.y, grid.k, grid.t, CASE WHEN s.score >= grid.t THEN 1 ELSE 0 END AS d FROM s, grid),
tot AS (
  SELECT model_id, k, any_value(t) AS t, count(*) AS rows_,
         count(*) FILTER (WHERE y = 1 AND d = 1) AS tp, count(*) FILTER (WHERE y = 0 AND d = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND d = 0) AS fn, count(*) FILTER (WHERE y = 0 AND d = 0) AS tn
  FROM ev GROUP BY model_id, k
),
sh AS (
  SELECT model_id, k, min(share) AS mn, max(share) AS mx FROM (
    SELECT model_id, k, group_value, CAST(sum(d) AS DOUBLE) / count(*) AS share FROM ev WHERE group_value IS NOT NULL GROUP BY model_id, k, group_value)
  GROUP BY model_id, k
),
sw AS (
  SELECT tot.model_id, tot.k, tot.t AS threshold, round_even((tot.t) * 10000, 0) / 10000 + 0.0 AS threshold_r4,
         round_even((coalesce(CAST(tp + tn AS DOUBLE) / nullif(rows_, 0), 0.0)) * 10000, 0) / 10000 + 0.0 AS accuracy, round_even((coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0.0)) * 10000, 0) / 10000 + 0.0 AS f1,
         CASE WHEN sh.mx = 0 THEN 0.0 ELSE sh.mn / sh.mx END AS raw_di, sh.mx - sh.mn AS raw_dp
  FROM tot LEFT JOIN sh USING (model_id, k)
),
pts AS (SELECT model_id, k, threshold, threshold_r4, accuracy, f1, round_even((raw_di) * 10000, 0) / 10000 + 0.0 AS di, raw_di >= 0.8 AS legal FROM sw),
dflt AS (
  SELECT model_id, round_even((coalesce(CAST(count(*) FILTER (WHERE (y = 1 AND score >= 0.5::DOUBLE) OR (y = 0 AND NOT coalesce(score >= 0.5::DOUBLE, false))) AS DOUBLE) / nullif(count(*), 0), 0.0)) * 10000, 0) / 10000 + 0.0 AS default_accuracy
  FROM s GROUP BY model_id
),
dsh AS (
  SELECT model_id, CASE WHEN max(share) = 0 THEN 0.0 ELSE round_even((min(share) / max(share)) * 10000, 0) / 10000 + 0.0 END AS default_di FROM (
    SELECT model_id, group_value, CAST(count(*) FILTER (WHERE score >= 0.5::DOUBLE) AS DOUBLE) / count(*) AS share
    FROM s WHERE group_value IS NOT NULL GROUP BY model_id, group_value)
  GROUP BY model_id
),
best AS (
  SELECT model_id,
         arg_max((threshold_r4, f1, di, accuracy, legal), (CAST(legal AS INTEGER), CASE WHEN legal THEN f1 ELSE di END, -threshold)) AS p,
         CAST(count(*) FILTER (WHERE legal) AS INTEGER) AS legal_points
  FROM pts GROUP BY model_id
)
SELECT best.model_id, p[1] AS optimal_threshold, p[2] AS optimal_f1, p[3] AS optimal_di, p[4] AS optimal_accuracy, p[5] AS optimal_legal,
       dflt.default_accuracy, dsh.default_di, round_even((dflt.default_accuracy - p[4]) * 10000, 0) / 10000 + 0.0 AS accuracy_cost, legal_points
FROM best JOIN dflt USING (model_id) LEFT JOIN dsh USING (model_id)
