-- Distinct and null counts and the ten most frequent values with their share, per string column.
WITH kv AS (
  SELECT 'loan_ref' AS column_name, loan_ref AS value FROM loan_applications
  UNION ALL
  SELECT 'branch_code' AS column_name, branch_code AS value FROM loan_applications
  UNION ALL
  SELECT 'channel' AS column_name, channel AS value FROM loan_applications
  UNION ALL
  SELECT 'gender' AS column_name, gender AS value FROM loan_applications
  UNION ALL
  SELECT 'married' AS column_name, married AS value FROM loan_applications
  UNION ALL
  SELECT 'dependents' AS column_name, dependents AS value FROM loan_applications
  UNION ALL
  SELECT 'education' AS column_name, education AS value FROM loan_applications
  UNION ALL
  SELECT 'self_employed' AS column_name, self_employed AS value FROM loan_applications
  UNION ALL
  SELECT 'ethnicity' AS column_name, ethnicity AS value FROM loan_applications
  UNION ALL
  SELECT 'employment_type' AS column_name, employment_type AS value FROM loan_applications
  UNION ALL
  SELECT 'property_area' AS column_name, property_area AS value FROM loan_applications
  UNION ALL
  SELECT 'purpose_note' AS column_name, purpose_note AS value FROM loan_applications
  UNION ALL
  SELECT 'loan_status' AS column_name, loan_status AS value FROM loan_applications
),
f AS (SELECT column_name, value, count(*) AS rows FROM kv GROUP BY column_name, value),
st AS (
  SELECT column_name, count(value) AS distinct_, coalesce(sum(rows) FILTER (WHERE value IS NULL), 0) AS nulls,
         coalesce(sum(rows) FILTER (WHERE value IS NOT NULL), 0) AS nonnull
  FROM f GROUP BY column_name
),
t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS rk FROM f WHERE value IS NOT NULL)
  WHERE rk <= 10
)
SELECT st.column_name, CAST(t.rk AS INTEGER) AS rank, t.value, t.rows, round_even((100.0 * t.rows / st.nonnull) * 100, 0) / 100 + 0.0 AS pct,
       st.distinct_ AS "distinct", CAST(st.nulls AS BIGINT) AS nulls
FROM st LEFT JOIN t USING (column_name)
