-- The three proxy detectors merged by method priority, with advice.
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
,
  nlv AS (
    SELECT 'age' AS feature, t.*, CAST(len(list_filter(q.cuts, lambda c: c < coalesce(CAST(t.age AS DOUBLE), 0.0))) AS VARCHAR) AS level FROM cur t, (SELECT quantile_cont(coalesce(CAST(age AS DOUBLE), 0.0), [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM cur) q
    UNION ALL
    SELECT 'applicant_income' AS feature, t.*, CAST(len(list_filter(q.cuts, lambda c: c < coalesce(CAST(t.applicant_income AS DOUBLE), 0.0))) AS VARCHAR) AS level FROM cur t, (SELECT quantile_cont(coalesce(CAST(applicant_income AS DOUBLE), 0.0), [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM cur) q
    UNION ALL
    SELECT 'coapplicant_income' AS feature, t.*, CAST(len(list_filter(q.cuts, lambda c: c < coalesce(CAST(t.coapplicant_income AS DOUBLE), 0.0))) AS VARCHAR) AS level FROM cur t, (SELECT quantile_cont(coalesce(CAST(coapplicant_income AS DOUBLE), 0.0), [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM cur) q
    UNION ALL
    SELECT 'loan_amount' AS feature, t.*, CAST(len(list_filter(q.cuts, lambda c: c < coalesce(CAST(t.loan_amount AS DOUBLE), 0.0))) AS VARCHAR) AS level FROM cur t, (SELECT quantile_cont(coalesce(CAST(loan_amount AS DOUBLE), 0.0), [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM cur) q
    UNION ALL
    SELECT 'loan_amount_term' AS feature, t.*, CAST(len(list_filter(q.cuts, lambda c: c < coalesce(CAST(t.loan_amount_term AS DOUBLE), 0.0))) AS VARCHAR) AS level FROM cur t, (SELECT quantile_cont(coalesce(CAST(loan_amount_term AS DOUBLE), 0.0), [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM cur) q
    UNION ALL
    SELECT 'credit_history' AS feature, t.*, CAST(len(list_filter(q.cuts, lambda c: c < coalesce(CAST(t.credit_history AS DOUBLE), 0.0))) AS VARCHAR) AS level FROM cur t, (SELECT quantile_cont(coalesce(CAST(credit_history AS DOUBLE), 0.0), [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM cur) q
    UNION ALL
    SELECT 'branch_code' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM cur t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(branch_code AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM cur GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.branch_code AS VARCHAR), 'MISSING')
    UNION ALL
    SELECT 'channel' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM cur t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(channel AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM cur GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.channel AS VARCHAR), 'MISSING')
    UNION ALL
    SELECT 'married' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM cur t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(married AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM cur GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.married AS VARCHAR), 'MISSING')
    UNION ALL
    SELECT 'dependents' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM cur t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(dependents AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM cur GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.dependents AS VARCHAR), 'MISSING')
    UNION ALL
    SELECT 'education' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM cur t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(education AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM cur GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.education AS VARCHAR), 'MISSING')
    UNION ALL
    SELECT 'self_employed' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM cur t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(self_employed AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM cur GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.self_employed AS VARCHAR), 'MISSING')
    UNION ALL
    SELECT 'employment_type' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM cur t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(employment_type AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM cur GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.employment_type AS VARCHAR), 'MISSING')
    UNION ALL
    SELECT 'property_area' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM cur t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(property_area AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM cur GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.property_area AS VARCHAR), 'MISSING')
    UNION ALL
    SELECT 'purpose_note' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM cur t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(purpose_note AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM cur GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.purpose_note AS VARCHAR), 'MISSING')
    UNION ALL
    SELECT 'loan_status' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM cur t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(loan_status AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM cur GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.loan_status AS VARCHAR), 'MISSING')
  ),
  mcells AS (
    SELECT 'gender' AS protected_column, feature, coalesce(CAST(gender AS VARCHAR), 'MISSING') AS g, level, count(*) AS o FROM nlv GROUP BY feature, 3, level
    UNION ALL
    SELECT 'ethnicity' AS protected_column, feature, coalesce(CAST(ethnicity AS VARCHAR), 'MISSING') AS g, level, count(*) AS o FROM nlv GROUP BY feature, 3, level
  ),
  mx AS (SELECT *, sum(o) OVER (PARTITION BY protected_column, feature) AS n, sum(o) OVER (PARTITION BY protected_column, feature, g) AS rt, sum(o) OVER (PARTITION BY protected_column, feature, level) AS ct FROM mcells),
  ms AS (SELECT protected_column, feature, sum(CAST(o AS DOUBLE) / n * ln(CAST(o AS DOUBLE) * n / (CAST(rt AS DOUBLE) * ct))) AS mi FROM mx GROUP BY protected_column, feature),
  mi AS (SELECT protected_column, feature, round_even((mi) * 10000, 0) / 10000 + 0.0 AS score, CASE WHEN mi >= 0.3 THEN 'HIGH' ELSE 'MEDIUM' END AS risk FROM ms WHERE mi >= 0.1)
,
  cells AS (
    SELECT 'gender' AS protected_column, 'branch_code' AS feature, CAST(gender AS VARCHAR) AS a, CAST(branch_code AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND branch_code IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'channel' AS feature, CAST(gender AS VARCHAR) AS a, CAST(channel AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND channel IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'married' AS feature, CAST(gender AS VARCHAR) AS a, CAST(married AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND married IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'dependents' AS feature, CAST(gender AS VARCHAR) AS a, CAST(dependents AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND dependents IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'education' AS feature, CAST(gender AS VARCHAR) AS a, CAST(education AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND education IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'self_employed' AS feature, CAST(gender AS VARCHAR) AS a, CAST(self_employed AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND self_employed IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'employment_type' AS feature, CAST(gender AS VARCHAR) AS a, CAST(employment_type AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND employment_type IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'property_area' AS feature, CAST(gender AS VARCHAR) AS a, CAST(property_area AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND property_area IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'purpose_note' AS feature, CAST(gender AS VARCHAR) AS a, CAST(purpose_note AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND purpose_note IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'loan_status' AS feature, CAST(gender AS VARCHAR) AS a, CAST(loan_status AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND loan_status IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'branch_code' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(branch_code AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND branch_code IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'channel' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(channel AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND channel IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'married' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(married AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND married IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'dependents' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(dependents AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND dependents IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'education' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(education AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND education IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'self_employed' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(self_employed AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND self_employed IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'employment_type' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(employment_type AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND employment_type IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'property_area' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(property_area AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND property_area IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'purpose_note' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(purpose_note AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND purpose_note IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'loan_status' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(loan_status AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND loan_status IS NOT NULL GROUP BY 3, 4
  ),
  cx AS (SELECT *, sum(o) OVER (PARTITION BY protected_column, feature) AS n, sum(o) OVER (PARTITION BY protected_column, feature, a) AS rt, sum(o) OVER (PARTITION BY protected_column, feature, b) AS ct FROM cells),
  vs AS (SELECT protected_column, feature, any_value(n) AS n, sum(CAST(o AS DOUBLE) * o / (CAST(rt AS DOUBLE) * ct)) AS s, count(DISTINCT a) AS la, count(DISTINCT b) AS lb FROM cx GROUP BY protected_column, feature),
  vv AS (SELECT protected_column, feature, CASE WHEN la <= 1 OR lb <= 1 OR n = 0 THEN 0.0 ELSE round_even((sqrt(greatest(n * (s - 1.0), 0.0) / (n * (least(la, lb) - 1)))) * 10000, 0) / 10000 + 0.0 END AS score FROM vs),
  cv AS (SELECT protected_column, feature, score, CASE WHEN score >= 0.5 THEN 'HIGH' ELSE 'MEDIUM' END AS risk FROM vv WHERE score >= 0.3)
,
u AS (
  SELECT protected_column, feature, 'correlation' AS method, score, risk, 0 AS prio FROM corr
  UNION ALL SELECT protected_column, feature, 'mutual_info', score, risk, 1 FROM mi
  UNION ALL SELECT protected_column, feature, 'cramers_v', score, risk, 2 FROM cv
),
f AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY protected_column, feature ORDER BY prio) = 1)
SELECT protected_column, feature, method, score, risk, CASE WHEN risk = 'HIGH' THEN 'remove' ELSE 'review' END AS advice,
       count(*) FILTER (WHERE risk = 'HIGH') OVER () AS high_risk, false AS safe_to_train
FROM f
