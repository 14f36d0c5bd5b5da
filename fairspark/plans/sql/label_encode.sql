-- Sorted-order codes of every string column (except loan_ref) of the current applications.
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
kv AS (
  SELECT 'branch_code' AS column_name, coalesce(branch_code, 'MISSING') AS value FROM cur
  UNION ALL
  SELECT 'channel' AS column_name, coalesce(channel, 'MISSING') AS value FROM cur
  UNION ALL
  SELECT 'gender' AS column_name, coalesce(gender, 'MISSING') AS value FROM cur
  UNION ALL
  SELECT 'married' AS column_name, coalesce(married, 'MISSING') AS value FROM cur
  UNION ALL
  SELECT 'dependents' AS column_name, coalesce(dependents, 'MISSING') AS value FROM cur
  UNION ALL
  SELECT 'education' AS column_name, coalesce(education, 'MISSING') AS value FROM cur
  UNION ALL
  SELECT 'self_employed' AS column_name, coalesce(self_employed, 'MISSING') AS value FROM cur
  UNION ALL
  SELECT 'ethnicity' AS column_name, coalesce(ethnicity, 'MISSING') AS value FROM cur
  UNION ALL
  SELECT 'employment_type' AS column_name, coalesce(employment_type, 'MISSING') AS value FROM cur
  UNION ALL
  SELECT 'property_area' AS column_name, coalesce(property_area, 'MISSING') AS value FROM cur
  UNION ALL
  SELECT 'purpose_note' AS column_name, coalesce(purpose_note, 'MISSING') AS value FROM cur
  UNION ALL
  SELECT 'loan_status' AS column_name, coalesce(loan_status, 'MISSING') AS value FROM cur
),
f AS (SELECT column_name, value, count(*) AS rows FROM kv GROUP BY column_name, value)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code, rows FROM f
