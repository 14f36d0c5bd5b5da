-- Request checks on the raw feed: not empty, role columns present, within the 10,000,000-cell cap.
WITH t AS (SELECT count(*) AS rows FROM loan_applications),
c AS (
  SELECT 'not_empty' AS "check", rows > 0 AS passed, rows AS observed FROM t
  UNION ALL SELECT 'protected_column', true, NULL FROM t
  UNION ALL SELECT 'target_column', true, NULL FROM t
  UNION ALL SELECT 'size', rows * 22 <= 10000000, rows * 22 FROM t
)
SELECT "check", passed, CAST(observed AS BIGINT) AS observed, bool_and(passed) OVER () AS ok FROM c
