-- Key-based pairing of current applications with each model's latest score: paired, unpaired and tied keys.
WITH cur AS (
  SELECT application_id FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
),
top AS (
  SELECT * FROM model_scores
  QUALIFY rank() OVER (PARTITION BY application_id, model_id ORDER BY scored_at DESC) = 1
),
k AS (SELECT model_id, application_id, count(DISTINCT score_id) AS ids FROM top GROUP BY model_id, application_id),
n AS (SELECT count(*) AS ncur FROM cur)
SELECT k.model_id,
       count(*) FILTER (WHERE k.application_id IN (SELECT application_id FROM cur)) AS paired,
       any_value(n.ncur) - count(*) FILTER (WHERE k.application_id IN (SELECT application_id FROM cur)) AS applications_without_score,
       count(*) FILTER (WHERE k.application_id NOT IN (SELECT application_id FROM loan_applications)) AS scores_without_application,
       count(*) FILTER (WHERE k.ids > 1) AS tied_keys
FROM k, n GROUP BY k.model_id
