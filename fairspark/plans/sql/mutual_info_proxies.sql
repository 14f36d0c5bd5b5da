-- Features sharing at least 0.1 nats of mutual information with gender or ethnicity.
WITH cur AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
),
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
SELECT * FROM mi
