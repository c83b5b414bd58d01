-- The export with the change feed applied: newest change per run wins, deletes remove.
WITH c AS (SELECT DISTINCT * FROM job_changes),
newest AS (
  SELECT * FROM c a
  WHERE NOT EXISTS (
    SELECT 1 FROM c b
    WHERE b.job_id = a.job_id
      AND (b.updated_at > a.updated_at OR (b.updated_at = a.updated_at AND b.change_id > a.change_id))
  )
)
SELECT job_id, scrape_job, instance, name, job, type, level, status, client, pool,
       sched_time, start_time, end_time, job_bytes, job_files, job_errors
FROM newest WHERE op <> 'D'
UNION ALL
SELECT DISTINCT * FROM jobs j WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.job_id = j.job_id)
