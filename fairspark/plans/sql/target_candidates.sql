-- Columns of the raw feed ranked as likely outcome columns by name, binary values and position.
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
SELECT column_name, score, name_match, binary_ AS "binary", is_last, CAST(row_number() OVER (ORDER BY score DESC, ordinal) AS INTEGER) AS rank
FROM s WHERE score > 0
