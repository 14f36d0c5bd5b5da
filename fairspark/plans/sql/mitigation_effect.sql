-- Each decision-mitigation method against the baseline: group rates and DI before and after.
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
),
ba AS (
  SELECT r.model_id, r.group_value, r.y, r.baseline AS before, m.method, CASE m.method WHEN 'thresholds' THEN t.thr_decision ELSE r.rej_decision END AS after
  FROM rej r JOIN thr t ON t.model_id = r.model_id AND t.application_id = r.application_id,
       (SELECT unnest(['thresholds', 'reject_option']) AS method) m
),
agg AS (
  SELECT model_id, method, group_value,
         CAST(sum(before) AS DOUBLE) / count(*) AS sb, CAST(sum(after) AS DOUBLE) / count(*) AS sa,
         count(*) FILTER (WHERE y = 1 AND before = 1) AS tpb, count(*) FILTER (WHERE y = 1 AND before = 0) AS fnb,
         count(*) FILTER (WHERE y = 0 AND before = 1) AS fpb, count(*) FILTER (WHERE y = 0 AND before = 0) AS tnb,
         count(*) FILTER (WHERE y = 1 AND after = 1) AS tpa, count(*) FILTER (WHERE y = 1 AND after = 0) AS fna,
         count(*) FILTER (WHERE y = 0 AND after = 1) AS fpa, count(*) FILTER (WHERE y = 0 AND after = 0) AS tna
  FROM ba WHERE group_value IS NOT NULL GROUP BY model_id, method, group_value
),
sm AS (
  SELECT model_id, method,
         CASE WHEN max(sb) = 0 THEN 0.0 ELSE round_even((min(sb) / max(sb)) * 10000, 0) / 10000 + 0.0 END AS di_before,
         CASE WHEN max(sa) = 0 THEN 0.0 ELSE round_even((min(sa) / max(sa)) * 10000, 0) / 10000 + 0.0 END AS di_after
  FROM agg GROUP BY model_id, method
)
SELECT a.model_id, a.method, a.group_value, round_even((sb) * 10000, 0) / 10000 + 0.0 AS pos_before, round_even((sa) * 10000, 0) / 10000 + 0.0 AS pos_after,
       round_even((coalesce(CAST(tpb AS DOUBLE) / nullif(tpb + fnb, 0), 0.0)) * 10000, 0) / 10000 + 0.0 AS tpr_before, round_even((coalesce(CAST(tpa AS DOUBLE) / nullif(tpa + fna, 0), 0.0)) * 10000, 0) / 10000 + 0.0 AS tpr_after,
       round_even((coalesce(CAST(fpb AS DOUBLE) / nullif(fpb + tnb, 0), 0.0)) * 10000, 0) / 10000 + 0.0 AS fpr_before, round_even((coalesce(CAST(fpa AS DOUBLE) / nullif(fpa + tna, 0), 0.0)) * 10000, 0) / 10000 + 0.0 AS fpr_after,
       sm.di_before, sm.di_after, round_even((sm.di_after - sm.di_before) * 10000, 0) / 10000 + 0.0 AS improvement, sm.di_after >= 0.8 AS compliant,
       CASE WHEN sm.di_before <> 0 THEN 100.0 * (sm.di_after - sm.di_before) / abs(sm.di_before) END AS change_pct
FROM agg a JOIN sm USING (model_id, method)
