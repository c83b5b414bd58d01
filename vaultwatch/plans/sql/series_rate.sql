-- Rate per window, computed inside each window from its own samples.
WITH grid AS (
  SELECT epoch_us(TIMESTAMPTZ '2026-03-30 09:00:00+00') + i * 30000000 AS t_us
  FROM range(361) AS r(i)
),
h AS (SELECT DISTINCT metric, scrape_job, instance, name, level, status, value, ts, epoch_us(ts) AS us FROM scrape_history),
w AS (
  SELECT g.t_us, h.scrape_job, h.instance, h.name, h.level, h.status, h.us, h.value
  FROM grid g JOIN h ON h.us > g.t_us - 300000000 AND h.us <= g.t_us
  WHERE h.metric = 'backup_latest_job_bytes_total'
),
p AS (
  SELECT *, lag(value) OVER (PARTITION BY t_us, scrape_job, instance, name, level, status ORDER BY us) AS pv FROM w
),
a AS (
  SELECT t_us, scrape_job, instance, name, level, status, count(*) AS n,
         min(us) / 1e6 AS f_s, max(us) / 1e6 AS l_s, arg_min(value, us) AS fv, arg_max(value, us) AS lv,
         sum(CASE WHEN pv IS NOT NULL AND value < pv THEN pv ELSE 0 END) AS resets
  FROM p GROUP BY ALL HAVING count(*) >= 2
),
b AS (
  SELECT *, lv - fv + resets AS inc, l_s - f_s AS span, (l_s - f_s) / (n - 1) AS avg_i,
         f_s - (t_us / 1e6 - 300) AS lead0, t_us / 1e6 - l_s AS trail
  FROM a
),
c AS (
  SELECT *, CASE WHEN inc > 0 AND fv >= 0 THEN least(lead0, span * fv / inc) ELSE lead0 END AS lead1 FROM b
)
SELECT make_timestamptz(t_us) AS eval_ts, scrape_job, instance, name, level, status,
       inc * (span + CASE WHEN lead1 < 1.1 * avg_i THEN lead1 ELSE avg_i / 2 END
                   + CASE WHEN trail < 1.1 * avg_i THEN trail ELSE avg_i / 2 END) / span / 300 AS rate
FROM c
