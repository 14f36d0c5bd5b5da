-- Models compared on applications decided by two or more of them.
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
d AS (SELECT * FROM s WHERE decision IS NOT NULL),
pc AS (SELECT application_id, count(DISTINCT model_id) AS models, min(decision) = max(decision) AS agree FROM d GROUP BY application_id HAVING count(DISTINCT model_id) >= 2),
sh AS (SELECT d.*, pc.agree FROM d JOIN pc USING (application_id)),
g AS (
  SELECT model_id, group_value, count(*) AS decisions, count(*) FILTER (WHERE decision = 1) AS approvals,
         round_even((CAST(count(*) FILTER (WHERE decision = 1) AS DOUBLE) / count(*)) * 10000, 0) / 10000 + 0.0 AS approval_rate
  FROM sh WHERE group_value IS NOT NULL GROUP BY model_id, group_value
),
di AS (SELECT model_id, CASE WHEN max(approval_rate) = 0 THEN 0.0 ELSE round_even((min(approval_rate) / max(approval_rate)) * 10000, 0) / 10000 + 0.0 END AS predicted_di FROM g GROUP BY model_id),
ag AS (SELECT model_id, round_even((avg(CAST(agree AS DOUBLE))) * 10000, 0) / 10000 + 0.0 AS agreement FROM sh GROUP BY model_id)
SELECT g.model_id, g.group_value, g.decisions, g.approvals, g.approval_rate, di.predicted_di, ag.agreement
FROM g JOIN di USING (model_id) JOIN ag USING (model_id)
