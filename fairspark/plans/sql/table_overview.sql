-- Shape, column names and types, and logical size in MiB of the raw feed.
WITH t AS (SELECT count(*) AS rows, sum(0  + CASE WHEN application_id IS NULL THEN 0 ELSE 8 END + coalesce(octet_length(encode(loan_ref)), 0) + coalesce(octet_length(encode(branch_code)), 0) + coalesce(octet_length(encode(channel)), 0) + CASE WHEN submitted_at IS NULL THEN 0 ELSE 8 END + CASE WHEN ingested_at IS NULL THEN 0 ELSE 8 END + coalesce(octet_length(encode(gender)), 0) + coalesce(octet_length(encode(married)), 0) + coalesce(octet_length(encode(dependents)), 0) + coalesce(octet_length(encode(education)), 0) + coalesce(octet_length(encode(self_employed)), 0) + CASE WHEN age IS NULL THEN 0 ELSE 8 END + coalesce(octet_length(encode(ethnicity)), 0) + coalesce(octet_length(encode(employment_type)), 0) + CASE WHEN applicant_income IS NULL THEN 0 ELSE 8 END + CASE WHEN coapplicant_income IS NULL THEN 0 ELSE 8 END + CASE WHEN loan_amount IS NULL THEN 0 ELSE 8 END + CASE WHEN loan_amount_term IS NULL THEN 0 ELSE 8 END + CASE WHEN credit_history IS NULL THEN 0 ELSE 8 END + coalesce(octet_length(encode(property_area)), 0) + coalesce(octet_length(encode(purpose_note)), 0) + coalesce(octet_length(encode(loan_status)), 0)) AS bytes FROM loan_applications),
c AS (SELECT * FROM (VALUES (0, 'application_id', 'bigint'), (1, 'loan_ref', 'string'), (2, 'branch_code', 'string'), (3, 'channel', 'string'), (4, 'submitted_at', 'timestamp'), (5, 'ingested_at', 'timestamp'), (6, 'gender', 'string'), (7, 'married', 'string'), (8, 'dependents', 'string'), (9, 'education', 'string'), (10, 'self_employed', 'string'), (11, 'age', 'bigint'), (12, 'ethnicity', 'string'), (13, 'employment_type', 'string'), (14, 'applicant_income', 'bigint'), (15, 'coapplicant_income', 'bigint'), (16, 'loan_amount', 'bigint'), (17, 'loan_amount_term', 'bigint'), (18, 'credit_history', 'double'), (19, 'property_area', 'string'), (20, 'purpose_note', 'string'), (21, 'loan_status', 'string')) v(ordinal, column_name, data_type))
SELECT CAST(ordinal AS INTEGER) AS ordinal, column_name, data_type, rows, 22 AS columns,
       round_even((coalesce(bytes, 0) / (1024.0 * 1024.0)) * 100, 0) / 100 + 0.0 AS logical_mb
FROM c, t
