-- The waiting-jobs condition per evaluation; null without data.
WITH cgrid AS (
  SELECT epoch_us(TIMESTAMPTZ '2026-03-29 17:55:30+00') + i * 30000000 AS t_us FROM range(2170) AS r(i)
),
h AS (
  SELECT DISTINCT scrape_job, instance, name, level, status, epoch_us(ts) AS us
  FROM scrape_history WHERE metric = 'backup_latest_job_bytes_total'
),
live AS (
  SELECT g.t_us, h.scrape_job, h.instance, h.name, h.level, h.status
  FROM cgrid g JOIN h ON h.us > g.t_us - 300000000 AND h.us <= g.t_us
  GROUP BY ALL HAVING count(DISTINCT h.us) >= 2
),
counts AS (
  SELECT t_us, name, CASE
      WHEN status IN ('A', 'T', 'W') THEN 'completed'
      WHEN status IN ('D', 'F', 'L', 'M', 'S', 'a', 'c', 'd', 'i', 'j', 'l', 'm', 'p', 'q', 's', 't') THEN 'waiting'
      WHEN status = 'C' THEN 'created'
      WHEN status IN ('B', 'E', 'I', 'e', 'f') THEN 'failed'
      WHEN status = 'R' THEN 'running'
    END AS cls, count(*) AS n
  FROM live GROUP BY ALL
),
evals AS (
  SELECT epoch_us(TIMESTAMPTZ '2026-03-30 05:55:00+00') + i * 300000000 AS e_us FROM range(74) AS r(i)
),
class_counts AS (SELECT t_us, sum(n) AS n FROM counts WHERE cls = 'waiting' GROUP BY ALL),
last AS (
  SELECT e.e_us,
         arg_max(c.n, c.t_us) FILTER (WHERE c.t_us > e.e_us - 300000000) AS last_5m,
         arg_max(c.n, c.t_us) AS last_12h
  FROM evals e JOIN class_counts c ON c.t_us > e.e_us - 43200000000 AND c.t_us <= e.e_us
  GROUP BY e.e_us
),
cond AS (
  SELECT e.e_us,
         CASE WHEN l.last_5m IS NULL AND l.last_12h IS NULL THEN NULL
              ELSE coalesce(l.last_5m > 0, false) OR coalesce(l.last_12h > 0, false) END AS c
  FROM evals e LEFT JOIN last l ON e.e_us = l.e_us
),
states AS (
  SELECT e_us, CASE WHEN c IS NULL THEN 'no_data' WHEN NOT c THEN 'ok'
                    WHEN c AND lag(c) OVER (ORDER BY e_us) THEN 'alerting' ELSE 'pending' END AS state, c
  FROM cond
)
SELECT make_timestamptz(e_us) AS eval_ts, c AS condition FROM cond
WHERE e_us >= epoch_us(TIMESTAMPTZ '2026-03-30 06:00:00+00')
