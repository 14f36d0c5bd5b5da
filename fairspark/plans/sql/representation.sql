-- Group sizes and shares of all current applications, bands and imbalance ratio.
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
tot AS (SELECT count(*) AS total FROM lab),
g AS (
  SELECT group_value, count(*) AS n,
         round_even(100.0 * count(*) / any_value(total) * 100, 0) / 100 + 0.0 AS pct
  FROM lab, tot WHERE group_value IS NOT NULL GROUP BY group_value
),
s AS (SELECT max(pct) AS mx, min(pct) AS mn FROM g)
SELECT group_value, n, pct, pct < 20 AS underrepresented,
       CASE WHEN pct < 20 THEN 'under_20' WHEN pct < 35 THEN 'under_35' ELSE 'ok' END AS band,
       CASE WHEN mn = 0 THEN 'inf'::DOUBLE ELSE round_even(mx / mn * 100, 0) / 100 + 0.0 END AS imbalance_ratio,
       CASE WHEN mn = 0 THEN true ELSE round_even(mx / mn * 100, 0) / 100 > 2 END AS imbalanced
FROM g, s
