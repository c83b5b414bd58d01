-- A version ends at the first later change of its run; export rows stand before all changes.
WITH c AS (SELECT DISTINCT * FROM job_changes)
SELECT job_id, scrape_job, instance, name, job, type, level, status, client, pool, sched_time, start_time, end_time, job_bytes, job_files, job_errors,
  change_id, updated_at AS valid_from,
  (SELECT min(n.updated_at) FROM c n WHERE n.job_id = c.job_id AND (n.updated_at, n.change_id) > (c.updated_at, c.change_id)) AS valid_to
FROM c WHERE op <> 'D'
UNION ALL
SELECT j.*, NULL, NULL, (SELECT min(n.updated_at) FROM c n WHERE n.job_id = j.job_id)
FROM (SELECT DISTINCT * FROM jobs) j
WHERE coalesce((SELECT arg_min(n.op, (n.updated_at, n.change_id)) FROM c n WHERE n.job_id = j.job_id), 'U') <> 'I'
