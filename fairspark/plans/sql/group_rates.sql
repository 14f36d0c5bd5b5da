-- Favourable-outcome rate per gender group of the current applications.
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
)
SELECT group_value, n, labelled, positives, rate FROM g
