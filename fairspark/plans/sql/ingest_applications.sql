-- Curated applications: latest good version per application with the number of distinct good versions.
WITH good AS (
  SELECT DISTINCT a.* FROM loan_applications a
  WHERE a.submitted_at IS NOT NULL AND NOT coalesce(a.age < 0 OR a.age > 120, false)
    AND NOT coalesce(a.applicant_income < 0, false) AND NOT coalesce(a.loan_amount < 0, false)
    AND a.branch_code IN (SELECT branch_code FROM branches)
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY application_id) AS version_count,
         row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) AS rn
  FROM good)
WHERE rn = 1
