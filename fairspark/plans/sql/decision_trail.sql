-- Every model decision with the version of the application it was made on.
WITH v AS (
  SELECT application_id, ingested_at, any_value(loan_status) AS loan_status,
         any_value(hash(*COLUMNS(* EXCLUDE (ingested_at, loan_status)))) AS content
  FROM loan_applications GROUP BY application_id, ingested_at
),
s AS (SELECT DISTINCT ON (score_id) * FROM model_scores),
cur AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1),
seen AS (
  SELECT score_id, max(v.ingested_at) FILTER (v.ingested_at <= scored_at) AS version_at,
         count(*) FILTER (v.ingested_at > scored_at) AS later_versions
  FROM s LEFT JOIN v USING (application_id) GROUP BY score_id
)
SELECT s.score_id, s.application_id, s.model_id, m.model_version, s.scored_at,
       CASE WHEN isnan(s.score) THEN NULL ELSE s.score END AS score, s.decision,
       s.scored_at < m.trained_at AS before_training, seen.version_at, seen.later_versions,
       old.content <> cur.content AS stale,
       lead(s.score_id) OVER (PARTITION BY s.application_id, s.model_id ORDER BY s.scored_at, s.score_id) AS replaced_by,
       CASE lower(regexp_replace(cur.loan_status, '^\s+|\s+$', '', 'g')) WHEN 'y' THEN 1 WHEN 'n' THEN 0 END AS outcome
FROM s JOIN seen USING (score_id)
LEFT JOIN models m ON m.model_id = s.model_id
LEFT JOIN cur ON cur.application_id = s.application_id
LEFT JOIN v old ON old.application_id = s.application_id AND old.ingested_at = seen.version_at
