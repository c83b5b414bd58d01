-- Latest-bytes samples in each window (t - 300 s, t].
WITH grid AS (
  SELECT epoch_us(TIMESTAMPTZ '2026-03-30 09:00:00+00') + i * 30000000 AS t_us
  FROM range(361) AS r(i)
),
h AS (SELECT DISTINCT metric, scrape_job, instance, name, level, status, value, ts, epoch_us(ts) AS us FROM scrape_history)
SELECT make_timestamptz(g.t_us) AS eval_ts, h.scrape_job, h.instance, h.name, h.level, h.status, h.ts, h.value
FROM grid g JOIN h ON h.us > g.t_us - 300000000 AND h.us <= g.t_us
WHERE h.metric = 'backup_latest_job_bytes_total'
