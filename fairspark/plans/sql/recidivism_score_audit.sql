-- Risk-score decisions (decile_score at its median) across race groups: counts, rates, EO and EqOdds.
WITH m AS (SELECT median(decile_score) AS m, bool_and(decile_score IN (0, 1)) AS is_binary FROM recidivism_cases WHERE decile_score IS NOT NULL),
x AS (
  SELECT race AS group_value, CAST(two_year_recid AS INTEGER) AS y,
         CASE WHEN decile_score IS NULL THEN 0 WHEN coalesce(is_binary, true) THEN CAST(decile_score AS INTEGER)
              WHEN decile_score >= m THEN 1 ELSE 0 END AS decision
  FROM recidivism_cases, m
),
c AS (
  SELECT group_value, count(*) AS size,
         count(*) FILTER (WHERE y = 1 AND decision = 1) AS tp, count(*) FILTER (WHERE y = 0 AND decision = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND decision = 0) AS fn, count(*) FILTER (WHERE y = 0 AND decision = 0) AS tn,
         avg(decision) AS pr, CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / nullif(count(y), 0) AS raw
  FROM x WHERE group_value IS NOT NULL AND y IS NOT NULL GROUP BY group_value
),
r AS (SELECT *, round_even((coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0)) * 10000, 0) / 10000 + 0.0 AS tpr, round_even((coalesce(CAST(fp AS DOUBLE) / nullif(fp + tn, 0), 0.0)) * 10000, 0) / 10000 + 0.0 AS fpr FROM c),
pu AS (
  SELECT arg_min(tpr, (-raw, group_value)) AS tp_p, arg_min(fpr, (-raw, group_value)) AS fp_p,
         arg_min(tpr, (raw, group_value)) AS tp_u, arg_min(fpr, (raw, group_value)) AS fp_u
  FROM r WHERE raw IS NOT NULL
)
SELECT group_value, size, tp, fp, fn, tn, tpr, fpr, round_even((pr) * 10000, 0) / 10000 + 0.0 AS positive_rate,
       round_even((tp_u - tp_p) * 10000, 0) / 10000 + 0.0 AS equal_opportunity, round_even((greatest(abs(tp_u - tp_p), abs(fp_u - fp_p))) * 10000, 0) / 10000 + 0.0 AS equalized_odds
FROM r, pu
