-- Approved women per branch against the number expected among like applicants, with false alarms limited.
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
s AS (
  SELECT branch_code, credit_history, di, count(*)::DOUBLE AS n, count(*) FILTER (sex = 'f')::DOUBLE AS w,
         sum(y)::DOUBLE AS k, coalesce(sum(y) FILTER (sex = 'f'), 0) AS o
  FROM (SELECT *, lower(regexp_replace(gender, '^\s+|\s+$', '', 'g'))[1] AS sex FROM a) WHERE sex IN ('f', 'm') GROUP BY ALL
),
b AS (
  SELECT branch_code, sum(n) AS n, sum(o) AS observed, sum(w * k / n) AS expected,
         sum(CASE WHEN n > 1 THEN w * (n - w) * k * (n - k) / (n * n * (n - 1)) ELSE 0 END) AS variance
  FROM s GROUP BY branch_code
),
z AS (SELECT *, abs(observed - expected) / sqrt(2 * variance) AS t FROM b WHERE variance > 0),
-- the error function as a series of gamma functions
p AS (
  SELECT *, CASE WHEN t = 0 THEN 1 ELSE greatest(0, 1 - list_sum(list_transform(range(0, 250), lambda i: exp(-t * t + (2 * i + 1) * ln(t) - lgamma(i + 1.5))))) END AS p
  FROM z
),
r AS (SELECT *, count(*) OVER () * p / count(*) OVER (ORDER BY p) AS bound FROM p),
q AS (SELECT *, min(bound) OVER (ORDER BY p DESC) AS q FROM r)
SELECT branch_code, region, n::BIGINT AS n, observed::BIGINT AS observed, round_even(expected, 6) AS expected,
       round_even(p, 6) AS p_value, round_even(q, 6) AS q_value, q <= 0.05 AS flagged
FROM q LEFT JOIN branches USING (branch_code)
