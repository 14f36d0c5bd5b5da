-- Approval disparity by gender per UTC month of submission.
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
mo AS (SELECT *, CAST(date_trunc('month', timezone('UTC', submitted_at)) AS DATE) AS month FROM lab WHERE submitted_at IS NOT NULL),
apps AS (SELECT month, count(*) AS applications FROM mo GROUP BY month),
g AS (
  SELECT month, group_value, count(*) AS rows,
         round_even((CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / nullif(count(y), 0)) * 10000, 0) / 10000 + 0.0 AS rate
  FROM mo WHERE group_value IS NOT NULL GROUP BY month, group_value
),
s AS (SELECT month, count(rate) AS groups, min(rate) AS mn, max(rate) AS mx FROM g GROUP BY month)
SELECT g.month, g.group_value, g.rows, g.rate, apps.applications,
       CASE WHEN s.groups >= 2 THEN CASE WHEN s.mx = 0 THEN 0.0 ELSE round_even((s.mn / s.mx) * 10000, 0) / 10000 + 0.0 END END AS disparate_impact,
       CASE WHEN s.groups >= 2 THEN round_even((s.mx - s.mn) * 10000, 0) / 10000 + 0.0 END AS demographic_parity
FROM g JOIN s USING (month) JOIN apps USING (month)
