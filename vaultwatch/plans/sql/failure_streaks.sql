-- Failed runs belong together if the completed run before them is the same one.
WITH r AS (
  SELECT DISTINCT job_id, scrape_job, instance, name, level, start_time, status IN ('A', 'T', 'W') AS good FROM jobs
  WHERE type = 'B' AND start_time IS NOT NULL AND status IN ('A', 'T', 'W', 'B', 'E', 'I', 'e', 'f')
),
o AS (
  SELECT *, max(CASE WHEN good THEN {'s': start_time, 'j': job_id} END) OVER (PARTITION BY scrape_job, instance, name, level ORDER BY start_time, job_id) AS before,
    min(CASE WHEN good THEN {'s': start_time, 'j': job_id} END) OVER (PARTITION BY scrape_job, instance, name, level ORDER BY start_time, job_id
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS after
  FROM r
)
SELECT scrape_job, instance, name, level, arg_min(job_id, {'s': start_time, 'j': job_id}), min(start_time), max(start_time), count(*), before.s, after.s
FROM o WHERE NOT good GROUP BY scrape_job, instance, name, level, before, after
