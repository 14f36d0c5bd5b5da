-- Numeric features correlating with the sorted-order codes of gender or ethnicity (|r| >= 0.5).
WITH cur AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
),
  codes_gender AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) AS code FROM (SELECT DISTINCT coalesce(CAST(gender AS VARCHAR), 'MISSING') AS v FROM cur)),
  enc_gender AS (SELECT t.*, c.code AS _code FROM cur t JOIN codes_gender c ON c.v = coalesce(CAST(t.gender AS VARCHAR), 'MISSING')),
  codes_ethnicity AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) AS code FROM (SELECT DISTINCT coalesce(CAST(ethnicity AS VARCHAR), 'MISSING') AS v FROM cur)),
  enc_ethnicity AS (SELECT t.*, c.code AS _code FROM cur t JOIN codes_ethnicity c ON c.v = coalesce(CAST(t.ethnicity AS VARCHAR), 'MISSING')),
  r AS (
    SELECT 'gender' AS protected_column, 'age' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(age AS DOUBLE), 0.0) AS x FROM enc_gender)
    UNION ALL
    SELECT 'gender' AS protected_column, 'applicant_income' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(applicant_income AS DOUBLE), 0.0) AS x FROM enc_gender)
    UNION ALL
    SELECT 'gender' AS protected_column, 'coapplicant_income' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(coapplicant_income AS DOUBLE), 0.0) AS x FROM enc_gender)
    UNION ALL
    SELECT 'gender' AS protected_column, 'loan_amount' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(loan_amount AS DOUBLE), 0.0) AS x FROM enc_gender)
    UNION ALL
    SELECT 'gender' AS protected_column, 'loan_amount_term' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(loan_amount_term AS DOUBLE), 0.0) AS x FROM enc_gender)
    UNION ALL
    SELECT 'gender' AS protected_column, 'credit_history' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(credit_history AS DOUBLE), 0.0) AS x FROM enc_gender)
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'age' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(age AS DOUBLE), 0.0) AS x FROM enc_ethnicity)
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'applicant_income' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(applicant_income AS DOUBLE), 0.0) AS x FROM enc_ethnicity)
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'coapplicant_income' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(coapplicant_income AS DOUBLE), 0.0) AS x FROM enc_ethnicity)
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'loan_amount' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(loan_amount AS DOUBLE), 0.0) AS x FROM enc_ethnicity)
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'loan_amount_term' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(loan_amount_term AS DOUBLE), 0.0) AS x FROM enc_ethnicity)
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'credit_history' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(credit_history AS DOUBLE), 0.0) AS x FROM enc_ethnicity)
  ),
  corr AS (SELECT protected_column, feature, round_even((abs(r)) * 10000, 0) / 10000 + 0.0 AS score, CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction, CASE WHEN abs(r) >= 0.7 THEN 'HIGH' ELSE 'MEDIUM' END AS risk FROM r WHERE abs(r) >= 0.5)
SELECT * FROM corr
