-- Curated scores: latest good score per (application, model), with whether the pair was re-scored.
WITH s AS (SELECT * REPLACE (CASE WHEN isnan(score) THEN NULL ELSE score END AS score) FROM model_scores),
good AS (
  SELECT DISTINCT ON (score_id) * FROM s
  WHERE NOT coalesce(score < 0 OR score > 1, false)
    AND model_id IN (SELECT model_id FROM models)
    AND application_id IN (SELECT application_id FROM loan_applications)
)
SELECT application_id, model_id, score_id, run_id, scored_at, score, decision, ids > 1 AS rescored FROM (
  SELECT *, count(*) OVER (PARTITION BY application_id, model_id) AS ids,
         row_number() OVER (PARTITION BY application_id, model_id ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM good)
WHERE rn = 1
