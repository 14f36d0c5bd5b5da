-- decile_score binarised at its median (values already 0/1 are kept).
WITH vc AS (SELECT decile_score, count(*) AS rows FROM recidivism_cases GROUP BY decile_score),
m AS (SELECT median(decile_score) AS m, bool_and(decile_score IN (0, 1)) AS is_binary FROM recidivism_cases WHERE decile_score IS NOT NULL)
SELECT decile_score, rows, CASE WHEN NOT coalesce(is_binary, true) THEN CAST(m AS DOUBLE) END AS median,
       CAST(CASE WHEN decile_score IS NULL THEN 0 WHEN coalesce(is_binary, true) THEN decile_score
                 WHEN decile_score >= m THEN 1 ELSE 0 END AS INTEGER) AS decision
FROM vc, m
