-- The daily DI monitor's final table: per UTC day of submission over current applications.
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
d AS (SELECT *, CAST(timezone('UTC', submitted_at) AS DATE) AS day FROM lab WHERE submitted_at IS NOT NULL),
apps AS (SELECT day, count(*) AS applications FROM d GROUP BY day),
g AS (
  SELECT day, group_value, round_even((CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / count(y)) * 10000, 0) / 10000 + 0.0 AS rate
  FROM d WHERE group_value IS NOT NULL GROUP BY day, group_value HAVING count(y) > 0
),
s AS (SELECT day, count(*) AS groups, min(rate) AS min_rate, max(rate) AS max_rate FROM g GROUP BY day)
SELECT apps.day, apps.applications, coalesce(s.groups, 0) AS groups, s.min_rate, s.max_rate,
       CASE WHEN s.groups >= 2 THEN CASE WHEN s.max_rate = 0 THEN 0.0 ELSE round_even((s.min_rate / s.max_rate) * 10000, 0) / 10000 + 0.0 END END AS disparate_impact
FROM apps LEFT JOIN s USING (day)
