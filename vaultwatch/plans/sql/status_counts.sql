-- Series with two or more distinct sample times per window, counted per class.
WITH grid AS (
  SELECT epoch_us(TIMESTAMPTZ '2026-03-30 09:00:00+00') + i * 30000000 AS t_us
  FROM range(361) AS r(i)
),
h AS (SELECT DISTINCT metric, scrape_job, instance, name, level, status, value, ts, epoch_us(ts) AS us FROM scrape_history),
live AS (
  SELECT g.t_us, h.scrape_job, h.instance, h.name, h.level, h.status
  FROM grid g JOIN h ON h.us > g.t_us - 300000000 AND h.us <= g.t_us
  WHERE h.metric = 'backup_latest_job_bytes_total'
  GROUP BY ALL HAVING count(DISTINCT h.us) >= 2
)
SELECT make_timestamptz(t_us) AS eval_ts, CASE
    WHEN status IN ('A', 'T', 'W') THEN 'completed'
    WHEN status IN ('D', 'F', 'L', 'M', 'S', 'a', 'c', 'd', 'i', 'j', 'l', 'm', 'p', 'q', 's', 't') THEN 'waiting'
    WHEN status = 'C' THEN 'created'
    WHEN status IN ('B', 'E', 'I', 'e', 'f') THEN 'failed'
    WHEN status = 'R' THEN 'running'
  END AS status_class, count(*) AS series_count
FROM live WHERE (CASE
    WHEN status IN ('A', 'T', 'W') THEN 'completed'
    WHEN status IN ('D', 'F', 'L', 'M', 'S', 'a', 'c', 'd', 'i', 'j', 'l', 'm', 'p', 'q', 's', 't') THEN 'waiting'
    WHEN status = 'C' THEN 'created'
    WHEN status IN ('B', 'E', 'I', 'e', 'f') THEN 'failed'
    WHEN status = 'R' THEN 'running'
  END) IS NOT NULL
GROUP BY ALL
