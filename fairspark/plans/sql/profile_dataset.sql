-- One-row summary of the full profile of the raw feed.
WITH n AS (
  SELECT sum(null_count) AS cells FROM (
  SELECT 0 AS ordinal, 'application_id' AS column_name, count(*) FILTER (WHERE application_id IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 1 AS ordinal, 'loan_ref' AS column_name, count(*) FILTER (WHERE loan_ref IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 2 AS ordinal, 'branch_code' AS column_name, count(*) FILTER (WHERE branch_code IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 3 AS ordinal, 'channel' AS column_name, count(*) FILTER (WHERE channel IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 4 AS ordinal, 'submitted_at' AS column_name, count(*) FILTER (WHERE submitted_at IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 5 AS ordinal, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 6 AS ordinal, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 7 AS ordinal, 'married' AS column_name, count(*) FILTER (WHERE married IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 8 AS ordinal, 'dependents' AS column_name, count(*) FILTER (WHERE dependents IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 9 AS ordinal, 'education' AS column_name, count(*) FILTER (WHERE education IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 10 AS ordinal, 'self_employed' AS column_name, count(*) FILTER (WHERE self_employed IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 11 AS ordinal, 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 12 AS ordinal, 'ethnicity' AS column_name, count(*) FILTER (WHERE ethnicity IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 13 AS ordinal, 'employment_type' AS column_name, count(*) FILTER (WHERE employment_type IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 14 AS ordinal, 'applicant_income' AS column_name, count(*) FILTER (WHERE applicant_income IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 15 AS ordinal, 'coapplicant_income' AS column_name, count(*) FILTER (WHERE coapplicant_income IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 16 AS ordinal, 'loan_amount' AS column_name, count(*) FILTER (WHERE loan_amount IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 17 AS ordinal, 'loan_amount_term' AS column_name, count(*) FILTER (WHERE loan_amount_term IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 18 AS ordinal, 'credit_history' AS column_name, count(*) FILTER (WHERE (credit_history IS NULL OR isnan(credit_history))) AS null_count FROM loan_applications
  UNION ALL
  SELECT 19 AS ordinal, 'property_area' AS column_name, count(*) FILTER (WHERE property_area IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 20 AS ordinal, 'purpose_note' AS column_name, count(*) FILTER (WHERE purpose_note IS NULL) AS null_count FROM loan_applications
  UNION ALL
  SELECT 21 AS ordinal, 'loan_status' AS column_name, count(*) FILTER (WHERE loan_status IS NULL) AS null_count FROM loan_applications
)),
t AS (SELECT count(*) AS rows FROM loan_applications),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM loan_applications)),
i AS (
  SELECT CAST(count(*) FILTER (WHERE top_pct > 70) AS INTEGER) AS imbalanced FROM (
    SELECT 0 AS ord, 'gender' AS column_name, 'gender' AS keyword, count(*) AS distinct_, arg_min(CAST(v AS VARCHAR), (-c, v)) AS top_value,
           round_even((100.0 * max(c) / sum(c)) * 100, 0) / 100 + 0.0 AS top_pct,
           list_transform(list_sort(list(v) FILTER (WHERE rk <= 5)), lambda x: CAST(x AS VARCHAR)) AS samples
    FROM (SELECT gender AS v, count(*) AS c, row_number() OVER (ORDER BY gender) AS rk FROM loan_applications WHERE gender IS NOT NULL GROUP BY gender)
    UNION ALL
    SELECT 1 AS ord, 'age' AS column_name, 'age' AS keyword, count(*) AS distinct_, arg_min(CAST(v AS VARCHAR), (-c, v)) AS top_value,
           round_even((100.0 * max(c) / sum(c)) * 100, 0) / 100 + 0.0 AS top_pct,
           list_transform(list_sort(list(v) FILTER (WHERE rk <= 5)), lambda x: CAST(x AS VARCHAR)) AS samples
    FROM (SELECT age AS v, count(*) AS c, row_number() OVER (ORDER BY age) AS rk FROM loan_applications WHERE age IS NOT NULL GROUP BY age)
    UNION ALL
    SELECT 2 AS ord, 'ethnicity' AS column_name, 'ethnicity' AS keyword, count(*) AS distinct_, arg_min(CAST(v AS VARCHAR), (-c, v)) AS top_value,
           round_even((100.0 * max(c) / sum(c)) * 100, 0) / 100 + 0.0 AS top_pct,
           list_transform(list_sort(list(v) FILTER (WHERE rk <= 5)), lambda x: CAST(x AS VARCHAR)) AS samples
    FROM (SELECT ethnicity AS v, count(*) AS c, row_number() OVER (ORDER BY ethnicity) AS rk FROM loan_applications WHERE ethnicity IS NOT NULL GROUP BY ethnicity)
  )
),
q AS (
  SELECT 100.0 * n.cells / (t.rows * 22) AS miss, 100.0 * (t.rows - d.distinct_rows) / t.rows AS dup, i.imbalanced,
         n.cells, t.rows, t.rows - d.distinct_rows AS duplicate_rows
  FROM n, t, d, i
),
sc AS (
  SELECT *, CAST(greatest(round_even(100 - least(2 * miss, 30) - least(2 * dup, 20) - least(10 * imbalanced, 20), 0), 0) AS INTEGER) AS score FROM q
),
tg AS (
  WITH c AS (
  SELECT 0 AS ordinal, 'application_id' AS column_name, false AS name_match, count(DISTINCT application_id) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 1 AS ordinal, 'loan_ref' AS column_name, true AS name_match, count(DISTINCT loan_ref) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 2 AS ordinal, 'branch_code' AS column_name, false AS name_match, count(DISTINCT branch_code) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 3 AS ordinal, 'channel' AS column_name, false AS name_match, count(DISTINCT channel) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 4 AS ordinal, 'submitted_at' AS column_name, false AS name_match, count(DISTINCT submitted_at) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 5 AS ordinal, 'ingested_at' AS column_name, false AS name_match, count(DISTINCT ingested_at) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 6 AS ordinal, 'gender' AS column_name, false AS name_match, count(DISTINCT gender) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 7 AS ordinal, 'married' AS column_name, false AS name_match, count(DISTINCT married) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 8 AS ordinal, 'dependents' AS column_name, false AS name_match, count(DISTINCT dependents) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 9 AS ordinal, 'education' AS column_name, false AS name_match, count(DISTINCT education) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 10 AS ordinal, 'self_employed' AS column_name, false AS name_match, count(DISTINCT self_employed) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 11 AS ordinal, 'age' AS column_name, false AS name_match, count(DISTINCT age) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 12 AS ordinal, 'ethnicity' AS column_name, false AS name_match, count(DISTINCT ethnicity) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 13 AS ordinal, 'employment_type' AS column_name, false AS name_match, count(DISTINCT employment_type) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 14 AS ordinal, 'applicant_income' AS column_name, true AS name_match, count(DISTINCT applicant_income) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 15 AS ordinal, 'coapplicant_income' AS column_name, true AS name_match, count(DISTINCT coapplicant_income) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 16 AS ordinal, 'loan_amount' AS column_name, true AS name_match, count(DISTINCT loan_amount) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 17 AS ordinal, 'loan_amount_term' AS column_name, true AS name_match, count(DISTINCT loan_amount_term) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 18 AS ordinal, 'credit_history' AS column_name, false AS name_match, count(DISTINCT credit_history) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 19 AS ordinal, 'property_area' AS column_name, false AS name_match, count(DISTINCT property_area) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 20 AS ordinal, 'purpose_note' AS column_name, false AS name_match, count(DISTINCT purpose_note) = 2 AS binary_, false AS is_last FROM loan_applications
  UNION ALL
  SELECT 21 AS ordinal, 'loan_status' AS column_name, true AS name_match, count(DISTINCT loan_status) = 2 AS binary_, true AS is_last FROM loan_applications
),
s AS (SELECT *, CAST((CASE WHEN name_match THEN 3 ELSE 0 END) + (CASE WHEN binary_ THEN 2 ELSE 0 END) + (CASE WHEN is_last THEN 1 ELSE 0 END) AS INTEGER) AS score FROM c)
  SELECT column_name FROM s WHERE score > 0 ORDER BY score DESC, ordinal LIMIT 1
)
SELECT sc.rows, 22 AS columns, sc.duplicate_rows, CAST(sc.cells AS BIGINT) AS null_cells, 7 AS numeric_columns, 13 AS string_columns,
       3 AS protected_columns, (SELECT column_name FROM tg) AS suggested_target, 'gender' AS suggested_protected,
       sc.score AS quality_score, CASE WHEN sc.score >= 80 THEN 'GOOD' WHEN sc.score >= 60 THEN 'FAIR' ELSE 'POOR' END AS grade
FROM sc
