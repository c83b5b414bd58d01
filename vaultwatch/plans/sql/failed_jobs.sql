-- Jobs whose present latest-bytes series has status f at 12:00, with their times.
WITH grid AS (SELECT epoch_us(TIMESTAMPTZ '2026-03-30 12:00:00+00') AS t_us),
h AS (SELECT DISTINCT metric, scrape_job, instance, name, level, status, value, ts, epoch_us(ts) AS us FROM scrape_history),
newest AS (
  SELECT g.t_us, h.scrape_job, h.instance, max(h.us) AS us
  FROM grid g JOIN h ON h.us > g.t_us - 300000000 AND h.us <= g.t_us
  GROUP BY g.t_us, h.scrape_job, h.instance
),
present AS (
  SELECT n.t_us, h.metric, h.scrape_job, h.instance, h.name, h.level, h.status, h.value
  FROM newest n JOIN h ON h.scrape_job = n.scrape_job AND h.instance = n.instance AND h.us = n.us
),
failed AS (
  SELECT b.scrape_job, b.instance, b.name, b.level,
    (SELECT max(value) FROM present s WHERE s.metric = 'backup_latest_job_sched_time' AND s.scrape_job = b.scrape_job
       AND s.instance = b.instance AND s.name = b.name AND s.level = b.level AND s.status = 'f') AS sched_time,
    (SELECT max(value) FROM present s WHERE s.metric = 'backup_latest_job_start_time' AND s.scrape_job = b.scrape_job
       AND s.instance = b.instance AND s.name = b.name AND s.level = b.level AND s.status = 'f') AS start_time,
    (SELECT max(value) FROM present s WHERE s.metric = 'backup_latest_job_end_time' AND s.scrape_job = b.scrape_job
       AND s.instance = b.instance AND s.name = b.name AND s.level = b.level AND s.status = 'f') AS end_time
  FROM (SELECT DISTINCT scrape_job, instance, name, level FROM present
        WHERE metric = 'backup_latest_job_bytes_total' AND status = 'f') b
)
SELECT * FROM failed
