-- Gender groups ranked by outcome percentage with lowest/middle/highest tags and the gap grade.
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
         round_even(100.0 * count(*) FILTER (WHERE y = 1) / count(y) * 100, 0) / 100 + 0.0 AS pct
  FROM lab WHERE group_value IS NOT NULL GROUP BY group_value HAVING count(y) > 0
),
r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY pct, group_value) AS INTEGER) AS position, count(*) OVER () AS k,
         round_even((max(pct) OVER () - min(pct) OVER ()) * 100, 0) / 100 + 0.0 AS gap
  FROM g
)
SELECT group_value, pct, position,
       CASE WHEN position = 1 THEN 'lowest' WHEN position = k THEN 'highest' ELSE 'middle' END AS tag,
       gap, CASE WHEN gap > 20 THEN 'HIGH' WHEN gap > 10 THEN 'MEDIUM' ELSE 'LOW' END AS gap_severity
FROM r
