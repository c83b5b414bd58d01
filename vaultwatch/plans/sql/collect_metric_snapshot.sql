-- The 2026-03-30 snapshot stamped with collection time 2026-03-31 00:00 UTC.
WITH runs AS (SELECT DISTINCT * FROM jobs),
newest AS (
  SELECT scrape_job, instance, name, level, max(start_time) AS ms
  FROM runs WHERE start_time IS NOT NULL GROUP BY ALL
),
latest AS (
  SELECT r.scrape_job, r.instance, r.name, r.level, r.status,
         CAST(coalesce(CAST(round_even(epoch_us(r.sched_time) / 1e6, 0) AS BIGINT), 0) AS DOUBLE) AS sched_v,
         CAST(coalesce(CAST(round_even(epoch_us(r.start_time) / 1e6, 0) AS BIGINT), 0) AS DOUBLE) AS start_v,
         CAST(coalesce(CAST(round_even(epoch_us(r.end_time) / 1e6, 0) AS BIGINT), 0) AS DOUBLE) AS end_v,
         CAST(r.job_bytes AS DOUBLE) AS bytes_v, CAST(r.job_files AS DOUBLE) AS files_v
  FROM runs r JOIN newest n
    ON r.scrape_job = n.scrape_job AND r.instance = n.instance
   AND r.name = n.name AND r.level = n.level AND r.start_time = n.ms
  WHERE r.type = 'B'
),
latest_samples AS (
  SELECT 'backup_latest_job_files_total' AS metric, scrape_job, instance, name, level, status, files_v AS value FROM latest
  UNION ALL SELECT 'backup_latest_job_bytes_total', scrape_job, instance, name, level, status, bytes_v FROM latest
  UNION ALL SELECT 'backup_latest_job_sched_time', scrape_job, instance, name, level, status, sched_v FROM latest
  UNION ALL SELECT 'backup_latest_job_start_time', scrape_job, instance, name, level, status, start_v FROM latest
  UNION ALL SELECT 'backup_latest_job_end_time', scrape_job, instance, name, level, status, end_v FROM latest
),
active AS (
  SELECT DISTINCT scrape_job, instance, name FROM runs
  WHERE CAST(sched_time AS DATE) = DATE '2026-03-30'
),
summary AS (
  SELECT r.scrape_job, r.instance, r.name, r.level,
         CAST(CAST(sum(r.job_bytes) AS BIGINT) AS DOUBLE) AS bytes_v,
         CAST(CAST(sum(r.job_files) AS BIGINT) AS DOUBLE) AS files_v
  FROM runs r JOIN active a ON r.scrape_job = a.scrape_job AND r.instance = a.instance AND r.name = a.name
  GROUP BY ALL
),
summary_samples AS (
  SELECT 'backup_summary_job_files_total' AS metric, scrape_job, instance, name, level,
         CAST(NULL AS VARCHAR) AS status, files_v AS value FROM summary
  UNION ALL SELECT 'backup_summary_job_bytes_total', scrape_job, instance, name, level, NULL, bytes_v FROM summary
)
SELECT *, TIMESTAMPTZ '2026-03-31 00:00:00+00' AS ts FROM (SELECT * FROM latest_samples UNION ALL SELECT * FROM summary_samples)
