-- Brute-force replay: every tick against every run.
WITH runs AS (SELECT DISTINCT * FROM jobs),
ticks AS (SELECT TIMESTAMP '2026-03-30 11:00:00' + to_seconds(30 * i) AS u FROM range(121) AS r(i)),
newest AS (
  SELECT t.u, r.scrape_job, r.instance, r.name, r.level, max(r.start_time) AS ms
  FROM ticks t JOIN runs r ON r.start_time <= t.u GROUP BY ALL
),
latest AS (
  SELECT n.u, r.scrape_job, r.instance, r.name, r.level, r.status,
         CAST(coalesce(CAST(round_even(epoch_us(r.sched_time) / 1e6, 0) AS BIGINT), 0) AS DOUBLE) AS sched_v,
         CAST(coalesce(CAST(round_even(epoch_us(r.start_time) / 1e6, 0) AS BIGINT), 0) AS DOUBLE) AS start_v,
         CAST(coalesce(CAST(round_even(epoch_us(r.end_time) / 1e6, 0) AS BIGINT), 0) AS DOUBLE) AS end_v,
         CAST(r.job_bytes AS DOUBLE) AS bytes_v, CAST(r.job_files AS DOUBLE) AS files_v
  FROM newest n JOIN runs r
    ON r.scrape_job = n.scrape_job AND r.instance = n.instance AND r.name = n.name
   AND r.level = n.level AND r.start_time = n.ms
  WHERE r.type = 'B'
),
active AS (
  SELECT DISTINCT t.u, r.scrape_job, r.instance, r.name
  FROM ticks t JOIN runs r ON r.sched_time <= t.u AND CAST(r.sched_time AS DATE) = CAST(t.u AS DATE)
),
summary AS (
  SELECT a.u, r.scrape_job, r.instance, r.name, r.level,
         CAST(CAST(sum(r.job_bytes) AS BIGINT) AS DOUBLE) AS bytes_v,
         CAST(CAST(sum(r.job_files) AS BIGINT) AS DOUBLE) AS files_v
  FROM active a JOIN runs r
    ON r.scrape_job = a.scrape_job AND r.instance = a.instance AND r.name = a.name AND r.sched_time <= a.u
  GROUP BY ALL
),
s AS (
  SELECT u, 'backup_latest_job_files_total' AS metric, scrape_job, instance, name, level, status, files_v AS value FROM latest
  UNION ALL SELECT u, 'backup_latest_job_bytes_total', scrape_job, instance, name, level, status, bytes_v FROM latest
  UNION ALL SELECT u, 'backup_latest_job_sched_time', scrape_job, instance, name, level, status, sched_v FROM latest
  UNION ALL SELECT u, 'backup_latest_job_start_time', scrape_job, instance, name, level, status, start_v FROM latest
  UNION ALL SELECT u, 'backup_latest_job_end_time', scrape_job, instance, name, level, status, end_v FROM latest
  UNION ALL SELECT u, 'backup_summary_job_files_total', scrape_job, instance, name, level, NULL, files_v FROM summary
  UNION ALL SELECT u, 'backup_summary_job_bytes_total', scrape_job, instance, name, level, NULL, bytes_v FROM summary
)
SELECT metric, scrape_job, instance, name, level, status, value, make_timestamptz(epoch_us(u)) AS ts FROM s
