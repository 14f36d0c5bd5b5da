-- Columns named like protected attributes: distribution, imbalance (top share > 70%) and samples.
WITH p AS (
  SELECT 0 AS ord, 'gender' AS column_name, 'gender' AS keyword, count(*) AS distinct_, arg_min(CAST(v AS VARCHAR), (-c, v)) AS top_value,
         round_even((100.0 * max(c) / sum(c)) * 100, 0) / 100 + 0.0 AS top_pct,
         list_transform(list_sort(list(v) FILTER (WHERE rk <= 5)), lambda x: CAST(x AS VARCHAR)) AS samples
  FROM (SELECT gender AS v, count(*) AS c, row_number() OVER (ORDER BY gender) AS rk FROM loan_applications WHERE gender IS NOT NULL GROUP BY gender)
  UNION ALL
  SELECT 1 AS ord, 'age' AS column_name, 'age' AS keyword, count(*) AS distinct_, arg_min(CAST(v AS VARCHAR), (-c, v)) AS top_value,
         round_even((100.0 * max(c) / sum(c)) * 100, 0) / 100 + 0.0 AS top_pct,
         list_transform(list_sort(list(v) FILTER (WHERE rk <= 5)), lambda x: CAST(x AS VARCHAR)) AS samples
  FROM (SELECT age AS v, count(*) AS c, row_number() OVER (ORDER BY age) AS rk FROM loan_applications WHERE age IS NOT NULL GROUP BY age)
  UNION ALL
  SELECT 2 AS ord, 'ethnicity' AS column_name, 'ethnicity' AS keyword, count(*) AS distinct_, arg_min(CAST(v AS VARCHAR), (-c, v)) AS top_value,
         round_even((100.0 * max(c) / sum(c)) * 100, 0) / 100 + 0.0 AS top_pct,
         list_transform(list_sort(list(v) FILTER (WHERE rk <= 5)), lambda x: CAST(x AS VARCHAR)) AS samples
  FROM (SELECT ethnicity AS v, count(*) AS c, row_number() OVER (ORDER BY ethnicity) AS rk FROM loan_applications WHERE ethnicity IS NOT NULL GROUP BY ethnicity)
)
SELECT column_name, keyword, distinct_ AS "distinct", top_value, top_pct, top_pct > 70 AS imbalanced, samples FROM p
