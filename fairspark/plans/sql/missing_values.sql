-- Columns of the raw feed with null cells (NaN counts as null): count and share of rows.
WITH n AS (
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
),
t AS (SELECT count(*) AS rows FROM loan_applications)
SELECT column_name, null_count, round_even((100.0 * null_count / rows) * 100, 0) / 100 + 0.0 AS null_pct FROM n, t WHERE null_count > 0
