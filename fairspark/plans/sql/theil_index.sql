-- Theil index of the favourable outcome over all current applications (two-pass form).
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
v AS (SELECT coalesce(y, 0) + 1e-10 AS v FROM lab),
mu AS (SELECT avg(v) AS mu FROM v),
t AS (SELECT round_even(greatest(0.0, avg((v / mu) * ln(v / mu))) * 10000, 0) / 10000 + 0.0 AS t FROM v, mu)
SELECT t AS theil_index,
       CASE WHEN t <= 0.1 THEN 'LOW' WHEN t <= 0.2 THEN 'MEDIUM' ELSE 'HIGH' END AS severity,
       t <= 0.2 AS passed
FROM t
