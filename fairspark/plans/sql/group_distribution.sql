-- Box-plot numbers of applicant income per gender group of the current applications.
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
v AS (SELECT group_value, CAST(applicant_income AS DOUBLE) AS x FROM lab WHERE group_value IS NOT NULL AND applicant_income IS NOT NULL),
q AS (
  SELECT group_value, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY group_value
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.group_value, f.n, f.q1, f.median, f.q3,
       min(v.x) FILTER (WHERE v.x >= f.lo AND v.x <= f.hi) AS whisker_low,
       max(v.x) FILTER (WHERE v.x >= f.lo AND v.x <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) AS outliers
FROM f JOIN v USING (group_value)
GROUP BY f.group_value, f.n, f.q1, f.median, f.q3
