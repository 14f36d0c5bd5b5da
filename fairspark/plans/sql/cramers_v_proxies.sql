-- String features associated with gender or ethnicity by Cramer's V (>= 0.3).
WITH cur AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
),
  cells AS (
    SELECT 'gender' AS protected_column, 'branch_code' AS feature, CAST(gender AS VARCHAR) AS a, CAST(branch_code AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND branch_code IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'channel' AS feature, CAST(gender AS VARCHAR) AS a, CAST(channel AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND channel IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'married' AS feature, CAST(gender AS VARCHAR) AS a, CAST(married AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND married IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'dependents' AS feature, CAST(gender AS VARCHAR) AS a, CAST(dependents AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND dependents IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'education' AS feature, CAST(gender AS VARCHAR) AS a, CAST(education AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND education IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'self_employed' AS feature, CAST(gender AS VARCHAR) AS a, CAST(self_employed AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND self_employed IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'employment_type' AS feature, CAST(gender AS VARCHAR) AS a, CAST(employment_type AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND employment_type IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'property_area' AS feature, CAST(gender AS VARCHAR) AS a, CAST(property_area AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND property_area IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'purpose_note' AS feature, CAST(gender AS VARCHAR) AS a, CAST(purpose_note AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND purpose_note IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'gender' AS protected_column, 'loan_status' AS feature, CAST(gender AS VARCHAR) AS a, CAST(loan_status AS VARCHAR) AS b, count(*) AS o FROM cur WHERE gender IS NOT NULL AND loan_status IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'branch_code' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(branch_code AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND branch_code IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'channel' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(channel AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND channel IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'married' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(married AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND married IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'dependents' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(dependents AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND dependents IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'education' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(education AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND education IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'self_employed' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(self_employed AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND self_employed IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'employment_type' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(employment_type AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND employment_type IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'property_area' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(property_area AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND property_area IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'purpose_note' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(purpose_note AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND purpose_note IS NOT NULL GROUP BY 3, 4
    UNION ALL
    SELECT 'ethnicity' AS protected_column, 'loan_status' AS feature, CAST(ethnicity AS VARCHAR) AS a, CAST(loan_status AS VARCHAR) AS b, count(*) AS o FROM cur WHERE ethnicity IS NOT NULL AND loan_status IS NOT NULL GROUP BY 3, 4
  ),
  cx AS (SELECT *, sum(o) OVER (PARTITION BY protected_column, feature) AS n, sum(o) OVER (PARTITION BY protected_column, feature, a) AS rt, sum(o) OVER (PARTITION BY protected_column, feature, b) AS ct FROM cells),
  vs AS (SELECT protected_column, feature, any_value(n) AS n, sum(CAST(o AS DOUBLE) * o / (CAST(rt AS DOUBLE) * ct)) AS s, count(DISTINCT a) AS la, count(DISTINCT b) AS lb FROM cx GROUP BY protected_column, feature),
  vv AS (SELECT protected_column, feature, CASE WHEN la <= 1 OR lb <= 1 OR n = 0 THEN 0.0 ELSE round_even((sqrt(greatest(n * (s - 1.0), 0.0) / (n * (least(la, lb) - 1)))) * 10000, 0) / 10000 + 0.0 END AS score FROM vs),
  cv AS (SELECT protected_column, feature, score, CASE WHEN score >= 0.5 THEN 'HIGH' ELSE 'MEDIUM' END AS risk FROM vv WHERE score >= 0.3)
SELECT * FROM cv
