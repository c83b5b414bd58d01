-- Per grid time and name, the target's present summary-bytes summed over levels.
WITH grid AS (
  SELECT epoch_us(TIMESTAMPTZ '2026-03-30 09:00:00+00') + i * 30000000 AS t_us
  FROM range(361) AS r(i)
),
h AS (SELECT DISTINCT metric, scrape_job, instance, name, level, status, value, ts, epoch_us(ts) AS us FROM scrape_history),
newest AS (
  SELECT g.t_us, h.scrape_job, h.instance, max(h.us) AS us
  FROM grid g JOIN h ON h.us > g.t_us - 300000000 AND h.us <= g.t_us
  GROUP BY g.t_us, h.scrape_job, h.instance
),
present AS (
  SELECT n.t_us, h.metric, h.scrape_job, h.instance, h.name, h.level, h.status, h.value
  FROM newest n JOIN h ON h.scrape_job = n.scrape_job AND h.instance = n.instance AND h.us = n.us
)
SELECT make_timestamptz(t_us) AS eval_ts, name, sum(value) AS value FROM present
WHERE metric = 'backup_summary_job_bytes_total' AND scrape_job = 'prod' AND instance = 'bexp-0000.corp.example:9625'
GROUP BY ALL
