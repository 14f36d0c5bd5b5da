-- Audit records left after deletions that match both id and owner.
SELECT * FROM audit_records r
WHERE NOT EXISTS (SELECT 1 FROM audit_deletions d WHERE d.result_id = r.result_id AND d.user_name = r.user_name)
