-- The bias detection within every branch of the current applications, with the branch region.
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
  SELECT branch_code, group_value, count(*) AS n, count(y) AS labelled, count(*) FILTER (WHERE y = 1) AS positives,
         round_even((CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / nullif(count(y), 0)) * 10000, 0) / 10000 + 0.0 AS rate
  FROM lab WHERE group_value IS NOT NULL GROUP BY branch_code, group_value
),
s AS (SELECT branch_code, count(rate) AS groups, min(rate) AS mn, max(rate) AS mx FROM g GROUP BY branch_code),
m AS (
  SELECT branch_code, groups,
         CASE WHEN groups >= 2 THEN CASE WHEN mx = 0 THEN 0.0 ELSE round_even((mn / mx) * 10000, 0) / 10000 + 0.0 END END AS di,
         CASE WHEN groups >= 2 THEN round_even((mx - mn) * 10000, 0) / 10000 + 0.0 END AS dp,
         CASE WHEN groups >= 2 THEN round_even((mn - mx) * 10000, 0) / 10000 + 0.0 END AS spd
  FROM s
),
v AS (
  SELECT *, greatest(CASE WHEN di >= 0.9 THEN 0 WHEN di >= 0.8 THEN 1 ELSE 2 END,
                     CASE WHEN dp <= 0.05 THEN 0 WHEN dp <= 0.10 THEN 1 ELSE 2 END,
                     CASE WHEN abs(spd) < 0.05 THEN 0 WHEN abs(spd) < 0.10 THEN 1 ELSE 2 END) AS worst
  FROM m
)
SELECT g.branch_code, b.region, g.group_value, g.n, g.labelled, g.positives, g.rate,
       v.di AS disparate_impact, v.dp AS demographic_parity, v.spd AS statistical_parity,
       CASE WHEN v.groups >= 2 THEN ['LOW', 'MEDIUM', 'HIGH'][v.worst + 1] END AS severity,
       CASE WHEN v.groups < 2 THEN 'INSUFFICIENT_GROUPS' WHEN v.di < 0.8 OR v.dp > 0.10 THEN 'FAIL' ELSE 'PASS' END AS verdict
FROM g JOIN v USING (branch_code) LEFT JOIN branches b USING (branch_code)
