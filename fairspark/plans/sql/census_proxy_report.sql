-- Census features standing in for sex or race, three detectors merged by priority.
WITH c AS (SELECT * FROM census_records),
  codes_sex AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) AS code FROM (SELECT DISTINCT coalesce(CAST(sex AS VARCHAR), 'MISSING') AS v FROM c)),
  enc_sex AS (SELECT t.*, c.code AS _code FROM c t JOIN codes_sex c ON c.v = coalesce(CAST(t.sex AS VARCHAR), 'MISSING')),
  codes_race AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) AS code FROM (SELECT DISTINCT coalesce(CAST(race AS VARCHAR), 'MISSING') AS v FROM c)),
  enc_race AS (SELECT t.*, c.code AS _code FROM c t JOIN codes_race c ON c.v = coalesce(CAST(t.race AS VARCHAR), 'MISSING')),
  r AS (
    SELECT 'sex' AS protected_column, 'age' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(age AS DOUBLE), 0.0) AS x FROM enc_sex)
    UNION ALL
    SELECT 'sex' AS protected_column, 'fnlwgt' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(fnlwgt AS DOUBLE), 0.0) AS x FROM enc_sex)
    UNION ALL
    SELECT 'sex' AS protected_column, 'education_num' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(education_num AS DOUBLE), 0.0) AS x FROM enc_sex)
    UNION ALL
    SELECT 'sex' AS protected_column, 'capital_gain' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(capital_gain AS DOUBLE), 0.0) AS x FROM enc_sex)
    UNION ALL
    SELECT 'sex' AS protected_column, 'capital_loss' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(capital_loss AS DOUBLE), 0.0) AS x FROM enc_sex)
    UNION ALL
    SELECT 'sex' AS protected_column, 'hours_per_week' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(hours_per_week AS DOUBLE), 0.0) AS x FROM enc_sex)
    UNION ALL
    SELECT 'race' AS protected_column, 'age' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(age AS DOUBLE), 0.0) AS x FROM enc_race)
    UNION ALL
    SELECT 'race' AS protected_column, 'fnlwgt' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(fnlwgt AS DOUBLE), 0.0) AS x FROM enc_race)
    UNION ALL
    SELECT 'race' AS protected_column, 'education_num' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(education_num AS DOUBLE), 0.0) AS x FROM enc_race)
    UNION ALL
    SELECT 'race' AS protected_column, 'capital_gain' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(capital_gain AS DOUBLE), 0.0) AS x FROM enc_race)
    UNION ALL
    SELECT 'race' AS protected_column, 'capital_loss' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(capital_loss AS DOUBLE), 0.0) AS x FROM enc_race)
    UNION ALL
    SELECT 'race' AS protected_column, 'hours_per_week' AS feature, CASE WHEN regr_sxx(_code, x) * regr_syy(_code, x) > 0 THEN regr_sxy(_code, x) / sqrt(regr_sxx(_code, x) * regr_syy(_code, x)) END AS r FROM (SELECT _code, coalesce(CAST(hours_per_week AS DOUBLE), 0.0) AS x FROM enc_race)
  ),
  corr AS (SELECT protected_column, feature, round_even((abs(r)) * 10000, 0) / 10000 + 0.0 AS score, CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction, CASE WHEN abs(r) >= 0.7 THEN 'HIGH' ELSE 'MEDIUM' END AS risk FROM r WHERE abs(r) >= 0.5)
,
  nlv AS (
    SELECT 'age' AS feature, t.*, CAST(len(list_filter(q.cuts, lambda c: c < coalesce(CAST(t.age AS DOUBLE), 0.0))) AS VARCHAR) AS level FROM c t, (SELECT quantile_cont(coalesce(CAST(age AS DOUBLE), 0.0), [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM c) q
    UNION ALL
    SELECT 'fnlwgt' AS feature, t.*, CAST(len(list_filter(q.cuts, lambda c: c < coalesce(CAST(t.fnlwgt AS DOUBLE), 0.0))) AS VARCHAR) AS level FROM c t, (SELECT quantile_cont(coalesce(CAST(fnlwgt AS DOUBLE), 0.0), [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM c) q
    UNION ALL
    SELECT 'education_num' AS feature, t.*, CAST(len(list_filter(q.cuts, lambda c: c < coalesce(CAST(t.education_num AS DOUBLE), 0.0))) AS VARCHAR) AS level FROM c t, (SELECT quantile_cont(coalesce(CAST(education_num AS DOUBLE), 0.0), [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM c) q
    UNION ALL
    SELECT 'capital_gain' AS feature, t.*, CAST(len(list_filter(q.cuts, lambda c: c < coalesce(CAST(t.capital_gain AS DOUBLE), 0.0))) AS VARCHAR) AS level FROM c t, (SELECT quantile_cont(coalesce(CAST(capital_gain AS DOUBLE), 0.0), [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM c) q
    UNION ALL
    SELECT 'capital_loss' AS feature, t.*, CAST(len(list_filter(q.cuts, lambda c: c < coalesce(CAST(t.capital_loss AS DOUBLE), 0.0))) AS VARCHAR) AS level FROM c t, (SELECT quantile_cont(coalesce(CAST(capital_loss AS DOUBLE), 0.0), [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM c) q
    UNION ALL
    SELECT 'hours_per_week' AS feature, t.*, CAST(len(list_filter(q.cuts, lambda c: c < coalesce(CAST(t.hours_per_week AS DOUBLE), 0.0))) AS VARCHAR) AS level FROM c t, (SELECT quantile_cont(coalesce(CAST(hours_per_week AS DOUBLE), 0.0), [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM c) q
    UNION ALL
    SELECT 'workclass' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM c t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(workclass AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM c GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.workclass AS VARCHAR), 'MISSING')
    UNION ALL
    SELECT 'education' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM c t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(education AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM c GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.education AS VARCHAR), 'MISSING')
    UNION ALL
    SELECT 'marital_status' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM c t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(marital_status AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM c GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.marital_status AS VARCHAR), 'MISSING')
    UNION ALL
    SELECT 'occupation' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM c t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(occupation AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM c GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.occupation AS VARCHAR), 'MISSING')
    UNION ALL
    SELECT 'relationship' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM c t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(relationship AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM c GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.relationship AS VARCHAR), 'MISSING')
    UNION ALL
    SELECT 'native_country' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM c t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(native_country AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM c GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.native_country AS VARCHAR), 'MISSING')
    UNION ALL
    SELECT 'income' AS feature, t.*, CASE WHEN tp.v IS NOT NULL THEN tp.v ELSE 'other' END AS level FROM c t LEFT JOIN (SELECT v FROM (SELECT coalesce(CAST(income AS VARCHAR), 'MISSING') AS v, count(*) AS c FROM c GROUP BY 1) QUALIFY row_number() OVER (ORDER BY c DESC, v) <= 20) tp ON tp.v = coalesce(CAST(t.income AS VARCHAR), 'MISSING')
  ),
  mcells AS (
    SELECT 'sex' AS protected_column, feature, coalesce(CAST(sex AS VARCHAR), 'MISSING') AS g, level, count(*) AS o FROM nlv GROUP BY feature, 3, level
    UNION ALL
    SELECT 'race' AS protected_column, feature, coalesce(CAST(race AS VARCHAR), 'MISSING') AS g, level, count(*) AS o FROM nlv GROUP BY feature, 3, level
  ),
  mx AS (SELECT *, sum(o) OVER (PARTITION BY protected_column, feature) AS n, sum(o) OVER (PARTITION BY protected_column, feature, g) AS rt, sum(o) OVER (PARTITION BY protected_column, feature, level) AS ct FROM mcells),
  ms AS (SELECT protected_column, feature, sum(CAST(o AS DOUBLE) / n * ln(CAST(o AS DOUBLE) * n / (CAST(rt AS DOUBLE) * ct))) AS mi FROM mx GROUP BY protected_column, feature),
  mi AS (SELECT protected_column, feature, round_even((mi) * 10000, 0) / 10000 + 0.0 AS score, CASE WHEN mi >= 0.3 THEN 'HIGH' ELSE 'MEDIUM' END AS risk FROM ms WHERE mi >= 0.1)
,
  cells AS (
    SELECT 'sex' AS protected_column, 'workclass' AS feature, CAST(sex AS VARCHAR) AS a, CAST(workclass AS VARCHAR) AS b, count(*) AS o FROM c WHERE sex IS NOT NULL AND workclass IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'sex' AS protected_column, 'education' AS feature, CAST(sex AS VARCHAR) AS a, CAST(education AS VARCHAR) AS b, count(*) AS o FROM c WHERE sex IS NOT NULL AND education IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'sex' AS protected_column, 'marital_status' AS feature, CAST(sex AS VARCHAR) AS a, CAST(marital_status AS VARCHAR) AS b, count(*) AS o FROM c WHERE sex IS NOT NULL AND marital_status IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'sex' AS protected_column, 'occupation' AS feature, CAST(sex AS VARCHAR) AS a, CAST(occupation AS VARCHAR) AS b, count(*) AS o FROM c WHERE sex IS NOT NULL AND occupation IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'sex' AS protected_column, 'relationship' AS feature, CAST(sex AS VARCHAR) AS a, CAST(relationship AS VARCHAR) AS b, count(*) AS o FROM c WHERE sex IS NOT NULL AND relationship IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'sex' AS protected_column, 'native_country' AS feature, CAST(sex AS VARCHAR) AS a, CAST(native_country AS VARCHAR) AS b, count(*) AS o FROM c WHERE sex IS NOT NULL AND native_country IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'sex' AS protected_column, 'income' AS feature, CAST(sex AS VARCHAR) AS a, CAST(income AS VARCHAR) AS b, count(*) AS o FROM c WHERE sex IS NOT NULL AND income IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'race' AS protected_column, 'workclass' AS feature, CAST(race AS VARCHAR) AS a, CAST(workclass AS VARCHAR) AS b, count(*) AS o FROM c WHERE race IS NOT NULL AND workclass IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'race' AS protected_column, 'education' AS feature, CAST(race AS VARCHAR) AS a, CAST(education AS VARCHAR) AS b, count(*) AS o FROM c WHERE race IS NOT NULL AND education IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'race' AS protected_column, 'marital_status' AS feature, CAST(race AS VARCHAR) AS a, CAST(marital_status AS VARCHAR) AS b, count(*) AS o FROM c WHERE race IS NOT NULL AND marital_status IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'race' AS protected_column, 'occupation' AS feature, CAST(race AS VARCHAR) AS a, CAST(occupation AS VARCHAR) AS b, count(*) AS o FROM c WHERE race IS NOT NULL AND occupation IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'race' AS protected_column, 'relationship' AS feature, CAST(race AS VARCHAR) AS a, CAST(relationship AS VARCHAR) AS b, count(*) AS o FROM c WHERE race IS NOT NULL AND relationship IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'race' AS protected_column, 'native_country' AS feature, CAST(race AS VARCHAR) AS a, CAST(native_country AS VARCHAR) AS b, count(*) AS o FROM c WHERE race IS NOT NULL AND native_country IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'race' AS protected_column, 'income' AS feature, CAST(race AS VARCHAR) AS a, CAST(income AS VARCHAR) AS b, count(*) AS o FROM c WHERE race IS NOT NULL AND income IS NOT NULL GROUP BY 3, 4
  ),
  cx AS (SELECT *, sum(o) OVER (PARTITION BY protected_column, feature) AS n, sum(o) OVER (PARTITION BY protected_column, feature, a) AS rt, sum(o) OVER (PARTITION BY protected_column, feature, b) AS ct FROM cells),
  vs AS (SELECT protected_column, feature, any_value(n) AS n, sum(CAST(o AS DOUBLE) * o / (CAST(rt AS DOUBLE) * ct)) AS s, count(DISTINCT a) AS la, count(DISTINCT b) AS lb FROM cx GROUP BY protected_column, feature),
  vv AS (SELECT protected_column, feature, CASE WHEN la <= 1 OR lb <= 1 OR n = 0 THEN 0.0 ELSE round_even((sqrt(greatest(n * (s - 1.0), 0.0) / (n * (least(la, lb) - 1)))) * 10000, 0) / 10000 + 0.0 END AS score FROM vs),
  cv AS (SELECT protected_column, feature, score, CASE WHEN score >= 0.5 THEN 'HIGH' ELSE 'MEDIUM' END AS risk FROM vv WHERE score >= 0.3)
,
u AS (
  SELECT protected_column, feature, 'correlation' AS method, score, risk, 0 AS prio FROM corr
  UNION ALL SELECT protected_column, feature, 'mutual_info', score, risk, 1 FROM mi
  UNION ALL SELECT protected_column, feature, 'cramers_v', score, risk, 2 FROM cv
),
f AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY protected_column, feature ORDER BY prio) = 1)
SELECT protected_column, feature, method, score, risk, CASE WHEN risk = 'HIGH' THEN 'remove' ELSE 'review' END AS advice,
       count(*) FILTER (WHERE risk = 'HIGH') OVER () AS high_risk, false AS safe_to_train
FROM f
