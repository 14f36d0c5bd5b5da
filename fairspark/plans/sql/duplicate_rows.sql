-- Rows, distinct rows over all columns (nulls equal) and their difference in the raw feed.
SELECT (SELECT count(*) FROM loan_applications) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS distinct_rows,
       (SELECT count(*) FROM loan_applications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS duplicate_rows
