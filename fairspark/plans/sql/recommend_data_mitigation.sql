-- Reweighing versus feature repair by DI improvement (repair leaves labels unchanged).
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
c AS (SELECT group_value, y, count(*) AS ngy FROM lab GROUP BY group_value, y),
m AS (
  SELECT *, sum(ngy) OVER () AS n, sum(ngy) OVER (PARTITION BY group_value) AS ng, sum(ngy) OVER (PARTITION BY y) AS ny FROM c
),
w AS (
  SELECT lab.application_id, lab.group_value, lab.y,
         coalesce(CASE WHEN lab.group_value IS NOT NULL AND lab.y IS NOT NULL THEN CAST(m.ng AS DOUBLE) * m.ny / (CAST(m.n AS DOUBLE) * m.ngy) END, 1.0) AS sample_weight
  FROM lab LEFT JOIN m ON m.group_value IS NOT DISTINCT FROM lab.group_value AND m.y IS NOT DISTINCT FROM lab.y
),
e AS (
  SELECT group_value,
         round_even((CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / nullif(count(y), 0)) * 10000, 0) / 10000 + 0.0 AS rate,
         round_even((sum(CASE WHEN y IS NOT NULL THEN sample_weight * y END) / sum(sample_weight)) * 10000, 0) / 10000 + 0.0 AS weighted_rate
  FROM w WHERE group_value IS NOT NULL GROUP BY group_value
),
d AS (
  SELECT CASE WHEN max(rate) = 0 THEN 0.0 ELSE round_even((min(rate) / max(rate)) * 10000, 0) / 10000 + 0.0 END AS di_before,
         CASE WHEN max(weighted_rate) = 0 THEN 0.0 ELSE round_even((min(weighted_rate) / max(weighted_rate)) * 10000, 0) / 10000 + 0.0 END AS di_after
  FROM e
),
raw AS (
  SELECT CASE WHEN max(r) = 0 THEN 0.0 ELSE round_even((min(r) / max(r)) * 10000, 0) / 10000 + 0.0 END AS di FROM (
    SELECT CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / nullif(count(y), 0) AS r FROM lab WHERE group_value IS NOT NULL GROUP BY group_value)
),
u AS (
  SELECT 'reweighing' AS method, di_before, di_after, round_even((di_after - di_before) * 10000, 0) / 10000 + 0.0 AS improvement, 0 AS prio FROM d
  UNION ALL SELECT 'repair', di, di, 0.0, 1 FROM raw
)
SELECT method, di_before, di_after, improvement, di_after >= 0.8 AS compliant,
       method = (SELECT arg_min(method, (-improvement, prio)) FROM u) AS recommended
FROM u
