-- Rule-based explanation of each audit with a DI: severity, compliance, best and worst group, advice.
WITH r AS (SELECT * FROM audit_records WHERE metrics.disparate_impact IS NOT NULL),
e AS (SELECT result_id, unnest(group_rates) AS g FROM r),
ex AS (
  SELECT result_id, count(*) AS k,
         arg_min(g.group_value, (-g.rate, g.group_value)) AS priv, arg_min(g.rate, (-g.rate, g.group_value)) AS priv_rate,
         arg_min(g.group_value, (g.rate, g.group_value)) AS unpriv, arg_min(g.rate, (g.rate, g.group_value)) AS unpriv_rate
  FROM e WHERE g.rate IS NOT NULL GROUP BY result_id
),
a AS (
  SELECT r.result_id, r.metrics.disparate_impact AS di,
         list_concat(CASE WHEN r.metrics.disparate_impact < 0.8 THEN ['reweigh', 'repair'] ELSE []::VARCHAR[] END,
                     CASE WHEN coalesce(r.metrics.statistical_parity_gap, 0.0) > 0.15 THEN ['oversample'] ELSE []::VARCHAR[] END,
                     CASE WHEN coalesce(r.metrics.theil_index, 0.0) > 0.2 THEN ['inspect_target'] ELSE []::VARCHAR[] END) AS items
  FROM r
)
SELECT a.result_id,
       CASE WHEN di >= 0.9 THEN 'LOW' WHEN di >= 0.8 THEN 'MEDIUM' ELSE 'HIGH' END AS severity, di >= 0.8 AS compliant,
       CASE WHEN ex.k >= 2 THEN ex.priv END AS privileged, CASE WHEN ex.k >= 2 THEN ex.priv_rate END AS privileged_rate,
       CASE WHEN ex.k >= 2 THEN ex.unpriv END AS unprivileged, CASE WHEN ex.k >= 2 THEN ex.unpriv_rate END AS unprivileged_rate,
       CASE WHEN len(items) = 0 THEN ['monitor'] ELSE items END AS advice
FROM a LEFT JOIN ex USING (result_id)
