-- Per model, month and gender group: population stability index of the scores against the model's first month.
WITH cur AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
),
lab AS (
  SELECT application_id,
         nullif(regexp_replace(gender, '^\s+|\s+$', '', 'g'), '') AS group_value,
         CASE lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) WHEN 'y' THEN 1 WHEN 'n' THEN 0 END AS y
  FROM cur
),
ls AS (
  SELECT * REPLACE (CASE WHEN isnan(score) THEN NULL ELSE score END AS score) FROM model_scores
  QUALIFY row_number() OVER (PARTITION BY application_id, model_id ORDER BY scored_at DESC, score_id DESC) = 1
),
s AS (
  SELECT model_id, group_value, score, CAST(date_trunc('month', scored_at) AS DATE) AS month,
         len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda x: x <= score)) AS bin
  FROM ls JOIN lab USING (application_id) WHERE score IS NOT NULL
),
b AS (SELECT model_id, min(month) AS baseline_month FROM s GROUP BY model_id),
m AS (
  SELECT model_id, month, group_value, baseline_month, count(*) AS n, avg(score) AS mean_score
  FROM s JOIN b USING (model_id) WHERE group_value IS NOT NULL GROUP BY ALL
),
c AS (SELECT model_id, month, group_value, bin, count(*) AS c FROM s GROUP BY ALL),
p AS (
  SELECT m.model_id, m.month, m.group_value,
         greatest(coalesce(now.c, 0) / m.n, 0.0001) AS x, greatest(coalesce(was.c, 0) / f.n, 0.0001) AS y
  FROM m
  JOIN m AS f ON f.model_id = m.model_id AND f.group_value = m.group_value AND f.month = m.baseline_month
  CROSS JOIN range(10) AS bins(bin)
  LEFT JOIN c AS now ON now.model_id = m.model_id AND now.group_value = m.group_value AND now.month = m.month AND now.bin = bins.bin
  LEFT JOIN c AS was ON was.model_id = m.model_id AND was.group_value = m.group_value AND was.month = f.month AND was.bin = bins.bin
)
SELECT m.*, i.psi
FROM m LEFT JOIN (SELECT model_id, month, group_value, sum((x - y) * ln(x / y)) AS psi FROM p GROUP BY ALL) AS i
  USING (model_id, month, group_value)
