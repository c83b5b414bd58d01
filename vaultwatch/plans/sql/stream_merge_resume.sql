-- The newest change that was delivered by then counts, else the export row.
WITH c AS (
  SELECT DISTINCT *, least(3, (change_id % 20 = 0)::INT + CASE WHEN updated_at < TIMESTAMPTZ '2026-03-30 00:00:00+00' THEN 1
    WHEN updated_at < TIMESTAMPTZ '2026-03-30 12:00:00+00' THEN 2 ELSE 3 END) AS due
  FROM job_changes
),
d AS (SELECT unnest([1, 2, 3])::INT AS delivery),
newest AS (
  SELECT d.delivery, c.* FROM d JOIN c ON c.due <= d.delivery
  QUALIFY row_number() OVER (PARTITION BY d.delivery, c.job_id ORDER BY c.updated_at DESC, c.change_id DESC) = 1
)
SELECT delivery, (SELECT max(change_id) FROM c WHERE c.due <= delivery) AS recorded_change_id, job_id, scrape_job, instance, name, job, type, level,
  status, client, pool, sched_time, start_time, end_time, job_bytes, job_files, job_errors
FROM newest WHERE op <> 'D'
UNION ALL
SELECT d.delivery, (SELECT max(change_id) FROM c WHERE c.due <= d.delivery), j.*
FROM d, (SELECT DISTINCT * FROM jobs) j
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.delivery = d.delivery AND n.job_id = j.job_id)
