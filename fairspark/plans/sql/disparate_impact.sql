-- Disparate impact of approvals by gender (rounded rates), severity and four-fifths pass.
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
  SELECT group_value, count(*) AS n, count(y) AS labelled, count(*) FILTER (WHERE y = 1) AS positives,
         CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / nullif(count(y), 0) AS raw_rate,
         round_even(CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / nullif(count(y), 0) * 10000, 0) / 10000 + 0.0 AS rate
  FROM lab WHERE group_value IS NOT NULL GROUP BY group_value
),
r AS (SELECT * FROM g WHERE rate IS NOT NULL),
s AS (SELECT count(*) AS groups, min(rate) AS mn, max(rate) AS mx,
             arg_min(group_value, (rate, group_value)) AS unpriv,
             arg_min(group_value, (-rate, group_value)) AS priv FROM r),
d AS (SELECT *, CASE WHEN groups >= 2 THEN CASE WHEN mx = 0 THEN 0.0 ELSE round_even(mn / mx * 10000, 0) / 10000 + 0.0 END END AS di FROM s)
SELECT di AS disparate_impact,
       CASE WHEN di IS NULL THEN NULL WHEN di >= 0.9 THEN 'LOW' WHEN di >= 0.8 THEN 'MEDIUM' ELSE 'HIGH' END AS severity,
       CASE WHEN groups >= 2 THEN di >= 0.8 END AS passed,
       unpriv AS unprivileged, priv AS privileged
FROM d
