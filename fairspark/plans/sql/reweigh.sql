-- Reweighing sample weight n_g * n_y / (n * n_gy) of every current application (1 without group or label).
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
)
SELECT application_id, group_value, y, sample_weight FROM w
