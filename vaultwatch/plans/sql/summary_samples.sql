-- Two samples per job level scheduled on 2026-03-30.
WITH runs AS (SELECT DISTINCT * FROM jobs),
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
SELECT * FROM summary_samples
