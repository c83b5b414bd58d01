-- Status counts at every 30-second time with samples in its window, over all of the data.
WITH h AS (
  SELECT DISTINCT scrape_job, instance, name, level, status, epoch_us(ts) AS us
  FROM scrape_history WHERE metric = 'backup_latest_job_bytes_total'
),
bounds AS (SELECT min(us) // 30000000 AS k0, (max(us) + 300000000) // 30000000 + 1 AS k1 FROM h),
grid AS (SELECT i * 30000000 AS t_us FROM bounds, range(k0, k1 + 1) AS r(i)),
live AS (
  SELECT g.t_us, h.scrape_job, h.instance, h.name, h.level, h.status
  FROM grid g JOIN h ON h.us > g.t_us - 300000000 AND h.us <= g.t_us
  GROUP BY ALL HAVING count(DISTINCT h.us) >= 2
),
classed AS (
  SELECT t_us, CASE
      WHEN status IN ('A', 'T', 'W') THEN 'completed'
      WHEN status IN ('D', 'F', 'L', 'M', 'S', 'a', 'c', 'd', 'i', 'j', 'l', 'm', 'p', 'q', 's', 't') THEN 'waiting'
      WHEN status = 'C' THEN 'created'
      WHEN status IN ('B', 'E', 'I', 'e', 'f') THEN 'failed'
      WHEN status = 'R' THEN 'running'
    END AS status_class
  FROM live
)
SELECT make_timestamptz(t_us) AS eval_ts, status_class, count(*) AS series_count
FROM classed WHERE status_class IS NOT NULL GROUP BY ALL
