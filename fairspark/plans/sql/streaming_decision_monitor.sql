-- The monitor's final table: decisions and approvals per (model, UTC day of scoring, gender group).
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
d AS (SELECT DISTINCT ON (score_id) * FROM model_scores),
x AS (SELECT d.model_id, CAST(timezone('UTC', d.scored_at) AS DATE) AS day, lab.group_value, d.decision FROM d JOIN lab USING (application_id))
SELECT model_id, day, group_value, count(decision) AS decisions, count(*) FILTER (WHERE decision = 1) AS approvals,
       CASE WHEN count(decision) > 0 THEN round_even((CAST(count(*) FILTER (WHERE decision = 1) AS DOUBLE) / count(decision)) * 10000, 0) / 10000 + 0.0 END AS approval_rate
FROM x GROUP BY model_id, day, group_value
