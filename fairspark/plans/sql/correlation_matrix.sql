-- Pearson correlation of every ordered pair of numeric columns and the label, on current applications.
WITH cur AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
),
lab AS (
  SELECT *,
         nullif(regexp_replace(gender, '^\s+|\s+$', '', 'g'), '') AS group_value,
         CASE lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) WHEN 'y' THEN 1 WHEN 'n' THEN 0 END AS y
  FROM cur
),
m AS (
  SELECT 'age' AS col_a, 'age' AS col_b, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND age IS NOT NULL) >= 2 AND regr_sxx(age, age) * regr_syy(age, age) > 0 THEN round_even((regr_sxy(age, age) / sqrt(regr_sxx(age, age) * regr_syy(age, age))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'age' AS col_a, 'applicant_income' AS col_b, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND applicant_income IS NOT NULL) >= 2 AND regr_sxx(age, applicant_income) * regr_syy(age, applicant_income) > 0 THEN round_even((regr_sxy(age, applicant_income) / sqrt(regr_sxx(age, applicant_income) * regr_syy(age, applicant_income))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'age' AS col_a, 'coapplicant_income' AS col_b, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND coapplicant_income IS NOT NULL) >= 2 AND regr_sxx(age, coapplicant_income) * regr_syy(age, coapplicant_income) > 0 THEN round_even((regr_sxy(age, coapplicant_income) / sqrt(regr_sxx(age, coapplicant_income) * regr_syy(age, coapplicant_income))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'age' AS col_a, 'loan_amount' AS col_b, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND loan_amount IS NOT NULL) >= 2 AND regr_sxx(age, loan_amount) * regr_syy(age, loan_amount) > 0 THEN round_even((regr_sxy(age, loan_amount) / sqrt(regr_sxx(age, loan_amount) * regr_syy(age, loan_amount))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'age' AS col_a, 'loan_amount_term' AS col_b, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND loan_amount_term IS NOT NULL) >= 2 AND regr_sxx(age, loan_amount_term) * regr_syy(age, loan_amount_term) > 0 THEN round_even((regr_sxy(age, loan_amount_term) / sqrt(regr_sxx(age, loan_amount_term) * regr_syy(age, loan_amount_term))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'age' AS col_a, 'credit_history' AS col_b, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND credit_history IS NOT NULL) >= 2 AND regr_sxx(age, credit_history) * regr_syy(age, credit_history) > 0 THEN round_even((regr_sxy(age, credit_history) / sqrt(regr_sxx(age, credit_history) * regr_syy(age, credit_history))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'age' AS col_a, 'y' AS col_b, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND y IS NOT NULL) >= 2 AND regr_sxx(age, y) * regr_syy(age, y) > 0 THEN round_even((regr_sxy(age, y) / sqrt(regr_sxx(age, y) * regr_syy(age, y))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'applicant_income' AS col_a, 'age' AS col_b, CASE WHEN count(*) FILTER (WHERE applicant_income IS NOT NULL AND age IS NOT NULL) >= 2 AND regr_sxx(applicant_income, age) * regr_syy(applicant_income, age) > 0 THEN round_even((regr_sxy(applicant_income, age) / sqrt(regr_sxx(applicant_income, age) * regr_syy(applicant_income, age))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'applicant_income' AS col_a, 'applicant_income' AS col_b, CASE WHEN count(*) FILTER (WHERE applicant_income IS NOT NULL AND applicant_income IS NOT NULL) >= 2 AND regr_sxx(applicant_income, applicant_income) * regr_syy(applicant_income, applicant_income) > 0 THEN round_even((regr_sxy(applicant_income, applicant_income) / sqrt(regr_sxx(applicant_income, applicant_income) * regr_syy(applicant_income, applicant_income))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'applicant_income' AS col_a, 'coapplicant_income' AS col_b, CASE WHEN count(*) FILTER (WHERE applicant_income IS NOT NULL AND coapplicant_income IS NOT NULL) >= 2 AND regr_sxx(applicant_income, coapplicant_income) * regr_syy(applicant_income, coapplicant_income) > 0 THEN round_even((regr_sxy(applicant_income, coapplicant_income) / sqrt(regr_sxx(applicant_income, coapplicant_income) * regr_syy(applicant_income, coapplicant_income))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'applicant_income' AS col_a, 'loan_amount' AS col_b, CASE WHEN count(*) FILTER (WHERE applicant_income IS NOT NULL AND loan_amount IS NOT NULL) >= 2 AND regr_sxx(applicant_income, loan_amount) * regr_syy(applicant_income, loan_amount) > 0 THEN round_even((regr_sxy(applicant_income, loan_amount) / sqrt(regr_sxx(applicant_income, loan_amount) * regr_syy(applicant_income, loan_amount))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'applicant_income' AS col_a, 'loan_amount_term' AS col_b, CASE WHEN count(*) FILTER (WHERE applicant_income IS NOT NULL AND loan_amount_term IS NOT NULL) >= 2 AND regr_sxx(applicant_income, loan_amount_term) * regr_syy(applicant_income, loan_amount_term) > 0 THEN round_even((regr_sxy(applicant_income, loan_amount_term) / sqrt(regr_sxx(applicant_income, loan_amount_term) * regr_syy(applicant_income, loan_amount_term))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'applicant_income' AS col_a, 'credit_history' AS col_b, CASE WHEN count(*) FILTER (WHERE applicant_income IS NOT NULL AND credit_history IS NOT NULL) >= 2 AND regr_sxx(applicant_income, credit_history) * regr_syy(applicant_income, credit_history) > 0 THEN round_even((regr_sxy(applicant_income, credit_history) / sqrt(regr_sxx(applicant_income, credit_history) * regr_syy(applicant_income, credit_history))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'applicant_income' AS col_a, 'y' AS col_b, CASE WHEN count(*) FILTER (WHERE applicant_income IS NOT NULL AND y IS NOT NULL) >= 2 AND regr_sxx(applicant_income, y) * regr_syy(applicant_income, y) > 0 THEN round_even((regr_sxy(applicant_income, y) / sqrt(regr_sxx(applicant_income, y) * regr_syy(applicant_income, y))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'coapplicant_income' AS col_a, 'age' AS col_b, CASE WHEN count(*) FILTER (WHERE coapplicant_income IS NOT NULL AND age IS NOT NULL) >= 2 AND regr_sxx(coapplicant_income, age) * regr_syy(coapplicant_income, age) > 0 THEN round_even((regr_sxy(coapplicant_income, age) / sqrt(regr_sxx(coapplicant_income, age) * regr_syy(coapplicant_income, age))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'coapplicant_income' AS col_a, 'applicant_income' AS col_b, CASE WHEN count(*) FILTER (WHERE coapplicant_income IS NOT NULL AND applicant_income IS NOT NULL) >= 2 AND regr_sxx(coapplicant_income, applicant_income) * regr_syy(coapplicant_income, applicant_income) > 0 THEN round_even((regr_sxy(coapplicant_income, applicant_income) / sqrt(regr_sxx(coapplicant_income, applicant_income) * regr_syy(coapplicant_income, applicant_income))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'coapplicant_income' AS col_a, 'coapplicant_income' AS col_b, CASE WHEN count(*) FILTER (WHERE coapplicant_income IS NOT NULL AND coapplicant_income IS NOT NULL) >= 2 AND regr_sxx(coapplicant_income, coapplicant_income) * regr_syy(coapplicant_income, coapplicant_income) > 0 THEN round_even((regr_sxy(coapplicant_income, coapplicant_income) / sqrt(regr_sxx(coapplicant_income, coapplicant_income) * regr_syy(coapplicant_income, coapplicant_income))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'coapplicant_income' AS col_a, 'loan_amount' AS col_b, CASE WHEN count(*) FILTER (WHERE coapplicant_income IS NOT NULL AND loan_amount IS NOT NULL) >= 2 AND regr_sxx(coapplicant_income, loan_amount) * regr_syy(coapplicant_income, loan_amount) > 0 THEN round_even((regr_sxy(coapplicant_income, loan_amount) / sqrt(regr_sxx(coapplicant_income, loan_amount) * regr_syy(coapplicant_income, loan_amount))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'coapplicant_income' AS col_a, 'loan_amount_term' AS col_b, CASE WHEN count(*) FILTER (WHERE coapplicant_income IS NOT NULL AND loan_amount_term IS NOT NULL) >= 2 AND regr_sxx(coapplicant_income, loan_amount_term) * regr_syy(coapplicant_income, loan_amount_term) > 0 THEN round_even((regr_sxy(coapplicant_income, loan_amount_term) / sqrt(regr_sxx(coapplicant_income, loan_amount_term) * regr_syy(coapplicant_income, loan_amount_term))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'coapplicant_income' AS col_a, 'credit_history' AS col_b, CASE WHEN count(*) FILTER (WHERE coapplicant_income IS NOT NULL AND credit_history IS NOT NULL) >= 2 AND regr_sxx(coapplicant_income, credit_history) * regr_syy(coapplicant_income, credit_history) > 0 THEN round_even((regr_sxy(coapplicant_income, credit_history) / sqrt(regr_sxx(coapplicant_income, credit_history) * regr_syy(coapplicant_income, credit_history))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'coapplicant_income' AS col_a, 'y' AS col_b, CASE WHEN count(*) FILTER (WHERE coapplicant_income IS NOT NULL AND y IS NOT NULL) >= 2 AND regr_sxx(coapplicant_income, y) * regr_syy(coapplicant_income, y) > 0 THEN round_even((regr_sxy(coapplicant_income, y) / sqrt(regr_sxx(coapplicant_income, y) * regr_syy(coapplicant_income, y))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'loan_amount' AS col_a, 'age' AS col_b, CASE WHEN count(*) FILTER (WHERE loan_amount IS NOT NULL AND age IS NOT NULL) >= 2 AND regr_sxx(loan_amount, age) * regr_syy(loan_amount, age) > 0 THEN round_even((regr_sxy(loan_amount, age) / sqrt(regr_sxx(loan_amount, age) * regr_syy(loan_amount, age))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'loan_amount' AS col_a, 'applicant_income' AS col_b, CASE WHEN count(*) FILTER (WHERE loan_amount IS NOT NULL AND applicant_income IS NOT NULL) >= 2 AND regr_sxx(loan_amount, applicant_income) * regr_syy(loan_amount, applicant_income) > 0 THEN round_even((regr_sxy(loan_amount, applicant_income) / sqrt(regr_sxx(loan_amount, applicant_income) * regr_syy(loan_amount, applicant_income))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'loan_amount' AS col_a, 'coapplicant_income' AS col_b, CASE WHEN count(*) FILTER (WHERE loan_amount IS NOT NULL AND coapplicant_income IS NOT NULL) >= 2 AND regr_sxx(loan_amount, coapplicant_income) * regr_syy(loan_amount, coapplicant_income) > 0 THEN round_even((regr_sxy(loan_amount, coapplicant_income) / sqrt(regr_sxx(loan_amount, coapplicant_income) * regr_syy(loan_amount, coapplicant_income))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'loan_amount' AS col_a, 'loan_amount' AS col_b, CASE WHEN count(*) FILTER (WHERE loan_amount IS NOT NULL AND loan_amount IS NOT NULL) >= 2 AND regr_sxx(loan_amount, loan_amount) * regr_syy(loan_amount, loan_amount) > 0 THEN round_even((regr_sxy(loan_amount, loan_amount) / sqrt(regr_sxx(loan_amount, loan_amount) * regr_syy(loan_amount, loan_amount))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'loan_amount' AS col_a, 'loan_amount_term' AS col_b, CASE WHEN count(*) FILTER (WHERE loan_amount IS NOT NULL AND loan_amount_term IS NOT NULL) >= 2 AND regr_sxx(loan_amount, loan_amount_term) * regr_syy(loan_amount, loan_amount_term) > 0 THEN round_even((regr_sxy(loan_amount, loan_amount_term) / sqrt(regr_sxx(loan_amount, loan_amount_term) * regr_syy(loan_amount, loan_amount_term))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'loan_amount' AS col_a, 'credit_history' AS col_b, CASE WHEN count(*) FILTER (WHERE loan_amount IS NOT NULL AND credit_history IS NOT NULL) >= 2 AND regr_sxx(loan_amount, credit_history) * regr_syy(loan_amount, credit_history) > 0 THEN round_even((regr_sxy(loan_amount, credit_history) / sqrt(regr_sxx(loan_amount, credit_history) * regr_syy(loan_amount, credit_history))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'loan_amount' AS col_a, 'y' AS col_b, CASE WHEN count(*) FILTER (WHERE loan_amount IS NOT NULL AND y IS NOT NULL) >= 2 AND regr_sxx(loan_amount, y) * regr_syy(loan_amount, y) > 0 THEN round_even((regr_sxy(loan_amount, y) / sqrt(regr_sxx(loan_amount, y) * regr_syy(loan_amount, y))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'loan_amount_term' AS col_a, 'age' AS col_b, CASE WHEN count(*) FILTER (WHERE loan_amount_term IS NOT NULL AND age IS NOT NULL) >= 2 AND regr_sxx(loan_amount_term, age) * regr_syy(loan_amount_term, age) > 0 THEN round_even((regr_sxy(loan_amount_term, age) / sqrt(regr_sxx(loan_amount_term, age) * regr_syy(loan_amount_term, age))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'loan_amount_term' AS col_a, 'applicant_income' AS col_b, CASE WHEN count(*) FILTER (WHERE loan_amount_term IS NOT NULL AND applicant_income IS NOT NULL) >= 2 AND regr_sxx(loan_amount_term, applicant_income) * regr_syy(loan_amount_term, applicant_income) > 0 THEN round_even((regr_sxy(loan_amount_term, applicant_income) / sqrt(regr_sxx(loan_amount_term, applicant_income) * regr_syy(loan_amount_term, applicant_income))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'loan_amount_term' AS col_a, 'coapplicant_income' AS col_b, CASE WHEN count(*) FILTER (WHERE loan_amount_term IS NOT NULL AND coapplicant_income IS NOT NULL) >= 2 AND regr_sxx(loan_amount_term, coapplicant_income) * regr_syy(loan_amount_term, coapplicant_income) > 0 THEN round_even((regr_sxy(loan_amount_term, coapplicant_income) / sqrt(regr_sxx(loan_amount_term, coapplicant_income) * regr_syy(loan_amount_term, coapplicant_income))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'loan_amount_term' AS col_a, 'loan_amount' AS col_b, CASE WHEN count(*) FILTER (WHERE loan_amount_term IS NOT NULL AND loan_amount IS NOT NULL) >= 2 AND regr_sxx(loan_amount_term, loan_amount) * regr_syy(loan_amount_term, loan_amount) > 0 THEN round_even((regr_sxy(loan_amount_term, loan_amount) / sqrt(regr_sxx(loan_amount_term, loan_amount) * regr_syy(loan_amount_term, loan_amount))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'loan_amount_term' AS col_a, 'loan_amount_term' AS col_b, CASE WHEN count(*) FILTER (WHERE loan_amount_term IS NOT NULL AND loan_amount_term IS NOT NULL) >= 2 AND regr_sxx(loan_amount_term, loan_amount_term) * regr_syy(loan_amount_term, loan_amount_term) > 0 THEN round_even((regr_sxy(loan_amount_term, loan_amount_term) / sqrt(regr_sxx(loan_amount_term, loan_amount_term) * regr_syy(loan_amount_term, loan_amount_term))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'loan_amount_term' AS col_a, 'credit_history' AS col_b, CASE WHEN count(*) FILTER (WHERE loan_amount_term IS NOT NULL AND credit_history IS NOT NULL) >= 2 AND regr_sxx(loan_amount_term, credit_history) * regr_syy(loan_amount_term, credit_history) > 0 THEN round_even((regr_sxy(loan_amount_term, credit_history) / sqrt(regr_sxx(loan_amount_term, credit_history) * regr_syy(loan_amount_term, credit_history))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'loan_amount_term' AS col_a, 'y' AS col_b, CASE WHEN count(*) FILTER (WHERE loan_amount_term IS NOT NULL AND y IS NOT NULL) >= 2 AND regr_sxx(loan_amount_term, y) * regr_syy(loan_amount_term, y) > 0 THEN round_even((regr_sxy(loan_amount_term, y) / sqrt(regr_sxx(loan_amount_term, y) * regr_syy(loan_amount_term, y))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'credit_history' AS col_a, 'age' AS col_b, CASE WHEN count(*) FILTER (WHERE credit_history IS NOT NULL AND age IS NOT NULL) >= 2 AND regr_sxx(credit_history, age) * regr_syy(credit_history, age) > 0 THEN round_even((regr_sxy(credit_history, age) / sqrt(regr_sxx(credit_history, age) * regr_syy(credit_history, age))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'credit_history' AS col_a, 'applicant_income' AS col_b, CASE WHEN count(*) FILTER (WHERE credit_history IS NOT NULL AND applicant_income IS NOT NULL) >= 2 AND regr_sxx(credit_history, applicant_income) * regr_syy(credit_history, applicant_income) > 0 THEN round_even((regr_sxy(credit_history, applicant_income) / sqrt(regr_sxx(credit_history, applicant_income) * regr_syy(credit_history, applicant_income))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'credit_history' AS col_a, 'coapplicant_income' AS col_b, CASE WHEN count(*) FILTER (WHERE credit_history IS NOT NULL AND coapplicant_income IS NOT NULL) >= 2 AND regr_sxx(credit_history, coapplicant_income) * regr_syy(credit_history, coapplicant_income) > 0 THEN round_even((regr_sxy(credit_history, coapplicant_income) / sqrt(regr_sxx(credit_history, coapplicant_income) * regr_syy(credit_history, coapplicant_income))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'credit_history' AS col_a, 'loan_amount' AS col_b, CASE WHEN count(*) FILTER (WHERE credit_history IS NOT NULL AND loan_amount IS NOT NULL) >= 2 AND regr_sxx(credit_history, loan_amount) * regr_syy(credit_history, loan_amount) > 0 THEN round_even((regr_sxy(credit_history, loan_amount) / sqrt(regr_sxx(credit_history, loan_amount) * regr_syy(credit_history, loan_amount))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'credit_history' AS col_a, 'loan_amount_term' AS col_b, CASE WHEN count(*) FILTER (WHERE credit_history IS NOT NULL AND loan_amount_term IS NOT NULL) >= 2 AND regr_sxx(credit_history, loan_amount_term) * regr_syy(credit_history, loan_amount_term) > 0 THEN round_even((regr_sxy(credit_history, loan_amount_term) / sqrt(regr_sxx(credit_history, loan_amount_term) * regr_syy(credit_history, loan_amount_term))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'credit_history' AS col_a, 'credit_history' AS col_b, CASE WHEN count(*) FILTER (WHERE credit_history IS NOT NULL AND credit_history IS NOT NULL) >= 2 AND regr_sxx(credit_history, credit_history) * regr_syy(credit_history, credit_history) > 0 THEN round_even((regr_sxy(credit_history, credit_history) / sqrt(regr_sxx(credit_history, credit_history) * regr_syy(credit_history, credit_history))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'credit_history' AS col_a, 'y' AS col_b, CASE WHEN count(*) FILTER (WHERE credit_history IS NOT NULL AND y IS NOT NULL) >= 2 AND regr_sxx(credit_history, y) * regr_syy(credit_history, y) > 0 THEN round_even((regr_sxy(credit_history, y) / sqrt(regr_sxx(credit_history, y) * regr_syy(credit_history, y))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'y' AS col_a, 'age' AS col_b, CASE WHEN count(*) FILTER (WHERE y IS NOT NULL AND age IS NOT NULL) >= 2 AND regr_sxx(y, age) * regr_syy(y, age) > 0 THEN round_even((regr_sxy(y, age) / sqrt(regr_sxx(y, age) * regr_syy(y, age))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'y' AS col_a, 'applicant_income' AS col_b, CASE WHEN count(*) FILTER (WHERE y IS NOT NULL AND applicant_income IS NOT NULL) >= 2 AND regr_sxx(y, applicant_income) * regr_syy(y, applicant_income) > 0 THEN round_even((regr_sxy(y, applicant_income) / sqrt(regr_sxx(y, applicant_income) * regr_syy(y, applicant_income))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'y' AS col_a, 'coapplicant_income' AS col_b, CASE WHEN count(*) FILTER (WHERE y IS NOT NULL AND coapplicant_income IS NOT NULL) >= 2 AND regr_sxx(y, coapplicant_income) * regr_syy(y, coapplicant_income) > 0 THEN round_even((regr_sxy(y, coapplicant_income) / sqrt(regr_sxx(y, coapplicant_income) * regr_syy(y, coapplicant_income))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'y' AS col_a, 'loan_amount' AS col_b, CASE WHEN count(*) FILTER (WHERE y IS NOT NULL AND loan_amount IS NOT NULL) >= 2 AND regr_sxx(y, loan_amount) * regr_syy(y, loan_amount) > 0 THEN round_even((regr_sxy(y, loan_amount) / sqrt(regr_sxx(y, loan_amount) * regr_syy(y, loan_amount))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'y' AS col_a, 'loan_amount_term' AS col_b, CASE WHEN count(*) FILTER (WHERE y IS NOT NULL AND loan_amount_term IS NOT NULL) >= 2 AND regr_sxx(y, loan_amount_term) * regr_syy(y, loan_amount_term) > 0 THEN round_even((regr_sxy(y, loan_amount_term) / sqrt(regr_sxx(y, loan_amount_term) * regr_syy(y, loan_amount_term))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'y' AS col_a, 'credit_history' AS col_b, CASE WHEN count(*) FILTER (WHERE y IS NOT NULL AND credit_history IS NOT NULL) >= 2 AND regr_sxx(y, credit_history) * regr_syy(y, credit_history) > 0 THEN round_even((regr_sxy(y, credit_history) / sqrt(regr_sxx(y, credit_history) * regr_syy(y, credit_history))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
  UNION ALL
  SELECT 'y' AS col_a, 'y' AS col_b, CASE WHEN count(*) FILTER (WHERE y IS NOT NULL AND y IS NOT NULL) >= 2 AND regr_sxx(y, y) * regr_syy(y, y) > 0 THEN round_even((regr_sxy(y, y) / sqrt(regr_sxx(y, y) * regr_syy(y, y))) * 1000, 0) / 1000 + 0.0 END AS r FROM lab
)
SELECT * FROM m
