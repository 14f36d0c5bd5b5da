-- Mean, median, sample std, min, max, sample skewness (G1) and null count of every numeric column.
WITH kv AS (
  SELECT 'application_id' AS column_name, CAST(application_id AS DOUBLE) AS v FROM loan_applications
  UNION ALL
  SELECT 'age' AS column_name, CAST(age AS DOUBLE) AS v FROM loan_applications
  UNION ALL
  SELECT 'applicant_income' AS column_name, CAST(applicant_income AS DOUBLE) AS v FROM loan_applications
  UNION ALL
  SELECT 'coapplicant_income' AS column_name, CAST(coapplicant_income AS DOUBLE) AS v FROM loan_applications
  UNION ALL
  SELECT 'loan_amount' AS column_name, CAST(loan_amount AS DOUBLE) AS v FROM loan_applications
  UNION ALL
  SELECT 'loan_amount_term' AS column_name, CAST(loan_amount_term AS DOUBLE) AS v FROM loan_applications
  UNION ALL
  SELECT 'credit_history' AS column_name, CASE WHEN isnan(credit_history) THEN NULL ELSE credit_history END AS v FROM loan_applications
),
s AS (
  SELECT column_name, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS std, min(v) AS mn, max(v) AS mx,
         count(v) AS n, count(*) - count(v) AS null_count, stddev_pop(v) AS sdp, skewness(v) AS sk
  FROM kv GROUP BY column_name
)
SELECT column_name, round_even((mean) * 1000, 0) / 1000 + 0.0 AS mean, round_even((median) * 1000, 0) / 1000 + 0.0 AS median, CASE WHEN n >= 2 THEN round_even((std) * 1000, 0) / 1000 + 0.0 END AS std,
       round_even((mn) * 1000, 0) / 1000 + 0.0 AS min, round_even((mx) * 1000, 0) / 1000 + 0.0 AS max,
       CASE WHEN n < 3 THEN NULL WHEN sdp = 0 THEN 0.0 ELSE round_even((sk) * 1000, 0) / 1000 + 0.0 END AS skew, null_count
FROM s
