-- One row per run and broken rule.
WITH runs AS (SELECT DISTINCT * FROM jobs)
SELECT job_id, 'null_status' AS reject_reason FROM runs WHERE status IS NULL
UNION ALL SELECT job_id, 'null_bytes' FROM runs WHERE job_bytes IS NULL
UNION ALL SELECT job_id, 'null_files' FROM runs WHERE job_files IS NULL
UNION ALL SELECT job_id, 'negative_bytes' FROM runs WHERE job_bytes < 0
UNION ALL SELECT job_id, 'negative_files' FROM runs WHERE job_files < 0
