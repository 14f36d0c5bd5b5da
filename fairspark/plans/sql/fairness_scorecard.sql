-- The suite's four label metrics with pass flags, a 0-100 score and its label.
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
g AS (
  SELECT group_value,
         CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / nullif(count(y), 0) AS raw_rate,
         round_even((CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / nullif(count(y), 0)) * 10000, 0) / 10000 + 0.0 AS rate
  FROM lab WHERE group_value IS NOT NULL GROUP BY group_value
),
p AS (
  SELECT arg_min(rate, (-raw_rate, group_value)) AS pr, arg_min(rate, (raw_rate, group_value)) AS ur
  FROM g WHERE raw_rate IS NOT NULL
),
v AS (SELECT coalesce(y, 0) + 1e-10 AS v FROM lab),
mu AS (SELECT avg(v) AS mu FROM v),
th AS (SELECT round_even((greatest(0.0, avg((v / mu) * ln(v / mu)))) * 10000, 0) / 10000 + 0.0 AS t FROM v, mu),
m AS (
  SELECT 'disparate_impact' AS metric, CASE WHEN pr IS NULL THEN NULL WHEN pr = 0 THEN 0.0 ELSE round_even((ur / pr) * 10000, 0) / 10000 + 0.0 END AS value, 0.8::DOUBLE AS threshold FROM p
  UNION ALL SELECT 'demographic_parity', round_even((pr - ur) * 10000, 0) / 10000 + 0.0, 0.1 FROM p
  UNION ALL SELECT 'statistical_parity', round_even((ur - pr) * 10000, 0) / 10000 + 0.0, 0.1 FROM p
  UNION ALL SELECT 'theil_index', t, 0.2::DOUBLE FROM th
),
j AS (
  SELECT *, coalesce(CASE metric WHEN 'disparate_impact' THEN value >= 0.8
                                 WHEN 'statistical_parity' THEN abs(value) <= 0.1
                                 ELSE value <= threshold END, false) AS passed
  FROM m
),
sc AS (SELECT CAST(round_even(100.0 * count(*) FILTER (WHERE passed) / 4, 0) AS INTEGER) AS score FROM j)
SELECT metric, value, threshold, passed, score,
       CASE WHEN score >= 80 THEN 'FAIR' WHEN score >= 60 THEN 'CONCERN' ELSE 'BIASED' END AS label,
       score = 100 AS all_passed
FROM j, sc
