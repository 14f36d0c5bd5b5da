-- Approval gap of each group to the others, split by credit history, income decile and loan decile.
WITH cur AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
),
lab AS (
  SELECT * REPLACE (CASE WHEN isnan(credit_history) THEN NULL ELSE credit_history END AS credit_history),
         CASE lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) WHEN 'y' THEN 1 WHEN 'n' THEN 0 END AS y
  FROM cur
),
a AS (
  SELECT *,
         CASE WHEN applicant_income IS NOT NULL THEN 1 + (10 * (rank() OVER (PARTITION BY applicant_income IS NULL ORDER BY applicant_income) - 1))
              // count(*) OVER (PARTITION BY applicant_income IS NULL) END AS di,
         CASE WHEN loan_amount IS NOT NULL THEN 1 + (10 * (rank() OVER (PARTITION BY loan_amount IS NULL ORDER BY loan_amount) - 1))
              // count(*) OVER (PARTITION BY loan_amount IS NULL) END AS dl
  FROM lab WHERE y IS NOT NULL
),
p AS (
  SELECT 'gender' AS protected_column, nullif(regexp_replace(gender, '^\s+|\s+$', '', 'g'), '') AS group_value, [credit_history, di, dl] AS s, y FROM a
  UNION ALL
  SELECT 'ethnicity', nullif(regexp_replace(ethnicity, '^\s+|\s+$', '', 'g'), ''), [credit_history, di, dl], y FROM a
),
-- every group against the rows of all other groups of its column
pairs AS (
  SELECT g.protected_column, g.group_value, p.s, p.y, p.group_value = g.group_value AS own
  FROM (SELECT DISTINCT protected_column, group_value FROM p WHERE group_value IS NOT NULL) g
  JOIN p ON p.protected_column = g.protected_column AND p.group_value IS NOT NULL
),
t AS (
  SELECT protected_column, group_value, count(*) FILTER (own) AS n, count(*) FILTER (NOT own) AS m,
         avg(y) FILTER (NOT own) - avg(y) FILTER (own) AS gap
  FROM pairs GROUP BY ALL
),
c AS (
  SELECT protected_column, group_value, s, count(*) FILTER (own) AS n_s, count(*) FILTER (NOT own) AS m_s,
         avg(y) FILTER (own) AS r_own, avg(y) FILTER (NOT own) AS r_other
  FROM pairs GROUP BY ALL
),
e AS (
  SELECT protected_column, group_value, n, gap,
         sum((coalesce(r_own, r_other) + coalesce(r_other, r_own)) / 2 * (m_s / m - n_s / n)) AS explained
  FROM c JOIN t USING (protected_column, group_value) WHERE m > 0 GROUP BY ALL
)
SELECT protected_column, group_value, n, round_even(gap, 4) AS gap, round_even(explained, 4) AS explained,
       round_even(gap - explained, 4) AS unexplained
FROM e
