-- Label rule and 0/1 mapping of every raw outcome value of the three outcome tables.
SELECT 'loan_applications' AS source, CAST(vc.v AS VARCHAR) AS raw_value, vc.rows, p.rule,
       CAST(CASE p.rule
         WHEN 1 THEN CAST(vc.v AS INTEGER)
         WHEN 2 THEN CASE lower(regexp_replace(CAST(vc.v AS VARCHAR), '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END
         WHEN 3 THEN CASE lower(regexp_replace(CAST(vc.v AS VARCHAR), '^\s+|\s+$', '', 'g')) WHEN 'y' THEN 1 WHEN 'n' THEN 0 END
         WHEN 4 THEN CASE WHEN contains(lower(CAST(vc.v AS VARCHAR)), '>50k') THEN 1 ELSE 0 END
         WHEN 5 THEN CASE WHEN vc.v = 1 THEN 1 WHEN vc.v = 2 THEN 0 END
         ELSE CASE WHEN vc.v = p.mode THEN 1 ELSE 0 END END AS INTEGER) AS y
FROM (SELECT loan_status AS v, count(*) AS rows FROM loan_applications GROUP BY loan_status) vc,
     (SELECT CASE WHEN coalesce(false, false) THEN 1
                  WHEN coalesce(bool_and(lower(regexp_replace(CAST(v AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('yes', 'no')), false) THEN 2
                  WHEN coalesce(bool_and(lower(regexp_replace(CAST(v AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('y', 'n')), false) THEN 3
                  WHEN coalesce(bool_or(contains(lower(CAST(v AS VARCHAR)), '>50k')), false) THEN 4
                  WHEN coalesce(false, false) THEN 5 ELSE 6 END AS rule,
             arg_min(v, (-rows, v)) AS mode
      FROM (SELECT loan_status AS v, count(*) AS rows FROM loan_applications WHERE loan_status IS NOT NULL GROUP BY loan_status)) p
UNION ALL
SELECT 'census_records' AS source, CAST(vc.v AS VARCHAR) AS raw_value, vc.rows, p.rule,
       CAST(CASE p.rule
         WHEN 1 THEN CAST(vc.v AS INTEGER)
         WHEN 2 THEN CASE lower(regexp_replace(CAST(vc.v AS VARCHAR), '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END
         WHEN 3 THEN CASE lower(regexp_replace(CAST(vc.v AS VARCHAR), '^\s+|\s+$', '', 'g')) WHEN 'y' THEN 1 WHEN 'n' THEN 0 END
         WHEN 4 THEN CASE WHEN contains(lower(CAST(vc.v AS VARCHAR)), '>50k') THEN 1 ELSE 0 END
         WHEN 5 THEN CASE WHEN vc.v = 1 THEN 1 WHEN vc.v = 2 THEN 0 END
         ELSE CASE WHEN vc.v = p.mode THEN 1 ELSE 0 END END AS INTEGER) AS y
FROM (SELECT income AS v, count(*) AS rows FROM census_records GROUP BY income) vc,
     (SELECT CASE WHEN coalesce(false, false) THEN 1
                  WHEN coalesce(bool_and(lower(regexp_replace(CAST(v AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('yes', 'no')), false) THEN 2
                  WHEN coalesce(bool_and(lower(regexp_replace(CAST(v AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('y', 'n')), false) THEN 3
                  WHEN coalesce(bool_or(contains(lower(CAST(v AS VARCHAR)), '>50k')), false) THEN 4
                  WHEN coalesce(false, false) THEN 5 ELSE 6 END AS rule,
             arg_min(v, (-rows, v)) AS mode
      FROM (SELECT income AS v, count(*) AS rows FROM census_records WHERE income IS NOT NULL GROUP BY income)) p
UNION ALL
SELECT 'recidivism_cases' AS source, CAST(vc.v AS VARCHAR) AS raw_value, vc.rows, p.rule,
       CAST(CASE p.rule
         WHEN 1 THEN CAST(vc.v AS INTEGER)
         WHEN 2 THEN CASE lower(regexp_replace(CAST(vc.v AS VARCHAR), '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END
         WHEN 3 THEN CASE lower(regexp_replace(CAST(vc.v AS VARCHAR), '^\s+|\s+$', '', 'g')) WHEN 'y' THEN 1 WHEN 'n' THEN 0 END
         WHEN 4 THEN CASE WHEN contains(lower(CAST(vc.v AS VARCHAR)), '>50k') THEN 1 ELSE 0 END
         WHEN 5 THEN CASE WHEN vc.v = 1 THEN 1 WHEN vc.v = 2 THEN 0 END
         ELSE CASE WHEN vc.v = p.mode THEN 1 ELSE 0 END END AS INTEGER) AS y
FROM (SELECT two_year_recid AS v, count(*) AS rows FROM recidivism_cases GROUP BY two_year_recid) vc,
     (SELECT CASE WHEN coalesce(bool_and(v IN (0, 1)), false) THEN 1
                  WHEN coalesce(bool_and(lower(regexp_replace(CAST(v AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('yes', 'no')), false) THEN 2
                  WHEN coalesce(bool_and(lower(regexp_replace(CAST(v AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('y', 'n')), false) THEN 3
                  WHEN coalesce(bool_or(contains(lower(CAST(v AS VARCHAR)), '>50k')), false) THEN 4
                  WHEN coalesce(bool_and(v IN (1, 2)), false) THEN 5 ELSE 6 END AS rule,
             arg_min(v, (-rows, v)) AS mode
      FROM (SELECT two_year_recid AS v, count(*) AS rows FROM recidivism_cases WHERE two_year_recid IS NOT NULL GROUP BY two_year_recid)) p
