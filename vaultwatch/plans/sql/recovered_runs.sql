-- Start-time samples name the runs; the other values of the newest one are looked up by its labels and time.
WITH h AS (SELECT DISTINCT * FROM scrape_history),
s AS (SELECT * FROM h WHERE metric = 'backup_latest_job_start_time' AND value <> 0 AND NOT isnan(value)),
newest AS (
  SELECT *, min(ts) OVER run AS first_seen FROM s
  WINDOW run AS (PARTITION BY scrape_job, instance, name, level, value)
  QUALIFY row_number() OVER (PARTITION BY scrape_job, instance, name, level, value ORDER BY ts DESC, status DESC NULLS LAST) = 1
),
other AS (
  SELECT scrape_job, instance, name, level, status, ts, max(value) FILTER (metric LIKE '%_sched_time') AS sched_time, max(value) FILTER (metric LIKE '%_end_time') AS end_time,
    max(value) FILTER (metric LIKE '%_bytes_total') AS job_bytes, max(value) FILTER (metric LIKE '%_files_total') AS job_files
  FROM h WHERE metric LIKE 'backup_latest_job_%' GROUP BY ALL
)
SELECT n.scrape_job, n.instance, n.name, n.level, n.value, n.status, o.sched_time, o.end_time, o.job_bytes, o.job_files, n.first_seen, n.ts
FROM newest n LEFT JOIN other o ON o.ts = n.ts AND o.scrape_job = n.scrape_job AND o.instance = n.instance AND o.name IS NOT DISTINCT FROM n.name
  AND o.level IS NOT DISTINCT FROM n.level AND o.status IS NOT DISTINCT FROM n.status
