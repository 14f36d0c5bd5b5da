-- One verdict from DI, DP, strict SPD and representation, with advice.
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
  SELECT group_value, count(*) AS n,
         round_even((CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / nullif(count(y), 0)) * 10000, 0) / 10000 + 0.0 AS rate
  FROM lab WHERE group_value IS NOT NULL GROUP BY group_value
),
tot AS (SELECT count(*) AS total FROM lab),
rep AS (
  SELECT max(pct) AS mx, min(pct) AS mn FROM (
    SELECT round_even(100.0 * n / total * 100, 0) / 100 + 0.0 AS pct FROM g, tot)
),
s AS (SELECT count(rate) AS groups, min(rate) AS mn, max(rate) AS mx FROM g),
d AS (
  SELECT groups,
         CASE WHEN mx = 0 THEN 0.0 ELSE round_even((mn / mx) * 10000, 0) / 10000 + 0.0 END AS di,
         round_even((mx - mn) * 10000, 0) / 10000 + 0.0 AS dp, round_even((mn - mx) * 10000, 0) / 10000 + 0.0 AS spd
  FROM s
),
f AS (
  SELECT d.*, coalesce(CASE WHEN rep.mn = 0 THEN true ELSE round_even(rep.mx / rep.mn * 100, 0) / 100 > 2 END, false) AS imbalanced,
         d.di >= 0.8 AND d.dp <= 0.10 AS ok,
         ['LOW', 'MEDIUM', 'HIGH'][greatest(CASE WHEN di >= 0.9 THEN 0 WHEN di >= 0.8 THEN 1 ELSE 2 END,
                                            CASE WHEN dp <= 0.05 THEN 0 WHEN dp <= 0.10 THEN 1 ELSE 2 END,
                                            CASE WHEN abs(spd) < 0.05 THEN 0 WHEN abs(spd) < 0.10 THEN 1 ELSE 2 END) + 1] AS sev
  FROM d, rep
)
SELECT CASE WHEN groups < 2 THEN 'INSUFFICIENT_GROUPS' WHEN ok THEN 'PASS' ELSE 'FAIL' END AS verdict,
       CASE WHEN groups >= 2 THEN ok END AS passed,
       CASE WHEN groups >= 2 THEN sev END AS severity,
       imbalanced,
       CASE WHEN groups < 2 THEN []::VARCHAR[]
            WHEN ok AND NOT imbalanced THEN ['none']
            ELSE list_concat(CASE WHEN NOT ok THEN ['reweigh', 'repair'] ELSE []::VARCHAR[] END,
                             CASE WHEN imbalanced THEN ['oversample'] ELSE []::VARCHAR[] END) END AS advice
FROM f
