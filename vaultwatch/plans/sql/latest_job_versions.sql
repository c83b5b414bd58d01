-- Newest change per run: no other change of the run is later (ties by change id).
WITH c AS (SELECT DISTINCT * FROM job_changes)
SELECT change_id, op, updated_at, job_id, scrape_job, instance, name, job, type, level, status, client, pool,
       sched_time, start_time, end_time, job_bytes, job_files, job_errors
FROM c a
WHERE NOT EXISTS (
  SELECT 1 FROM c b
  WHERE b.job_id = a.job_id
    AND (b.updated_at > a.updated_at OR (b.updated_at = a.updated_at AND b.change_id > a.change_id))
)
