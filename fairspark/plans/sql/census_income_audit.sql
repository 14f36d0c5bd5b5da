-- Income disparity across race groups of the census extract ('>50k' is favourable).
WITH c AS (
  SELECT nullif(regexp_replace(race, '^\s+|\s+$', '', 'g'), '') AS group_value,
         CASE WHEN lower(income) LIKE '%>50k%' THEN 1 ELSE 0 END AS y
  FROM census_records
),
tot AS (SELECT count(*) AS total FROM c),
g AS (
  SELECT group_value, count(*) AS n, count(*) FILTER (WHERE y = 1) AS positives,
         round_even((CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / count(*)) * 10000, 0) / 10000 + 0.0 AS rate
  FROM c WHERE group_value IS NOT NULL GROUP BY group_value
),
s AS (SELECT count(rate) AS groups, min(rate) AS mn, max(rate) AS mx FROM g),
m AS (
  SELECT groups,
         CASE WHEN groups >= 2 THEN CASE WHEN mx = 0 THEN 0.0 ELSE round_even((mn / mx) * 10000, 0) / 10000 + 0.0 END END AS di,
         CASE WHEN groups >= 2 THEN round_even((mx - mn) * 10000, 0) / 10000 + 0.0 END AS dp,
         CASE WHEN groups >= 2 THEN round_even((mn - mx) * 10000, 0) / 10000 + 0.0 END AS spd
  FROM s
),
v AS (
  SELECT *, greatest(CASE WHEN di >= 0.9 THEN 0 WHEN di >= 0.8 THEN 1 ELSE 2 END,
                     CASE WHEN dp <= 0.05 THEN 0 WHEN dp <= 0.10 THEN 1 ELSE 2 END,
                     CASE WHEN abs(spd) < 0.05 THEN 0 WHEN abs(spd) < 0.10 THEN 1 ELSE 2 END) AS worst
  FROM m
)
SELECT g.group_value, g.n, g.positives, g.rate, round_even(100.0 * g.n / tot.total * 100, 0) / 100 + 0.0 AS share_pct,
       v.di AS disparate_impact, v.dp AS demographic_parity, v.spd AS statistical_parity,
       CASE WHEN v.groups >= 2 THEN ['LOW', 'MEDIUM', 'HIGH'][v.worst + 1] END AS severity,
       CASE WHEN v.groups < 2 THEN 'INSUFFICIENT_GROUPS' WHEN v.di < 0.8 OR v.dp > 0.10 THEN 'FAIL' ELSE 'PASS' END AS verdict
FROM g, tot, v
