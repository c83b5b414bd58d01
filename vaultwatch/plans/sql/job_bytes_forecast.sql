-- Least-squares line of bytes over start day per job level, evaluated at day 30.
WITH runs AS (SELECT DISTINCT * FROM jobs),
t AS (
  SELECT scrape_job, instance, name, level,
         (epoch_us(start_time) - epoch_us(TIMESTAMP '2026-03-01 00:00:00')) / 86400e6 AS x,
         CAST(job_bytes AS DOUBLE) AS y
  FROM runs
  WHERE type = 'B' AND status = 'T' AND start_time IS NOT NULL AND job_bytes IS NOT NULL
),
m AS (
  SELECT scrape_job, instance, name, level, count(*) AS n, avg(x) AS mx, avg(y) AS my,
         count(DISTINCT x) AS nx
  FROM t GROUP BY ALL
),
f AS (
  SELECT m.scrape_job, m.instance, m.name, m.level, m.n,
         sum((t.x - m.mx) * (t.y - m.my)) / sum((t.x - m.mx) * (t.x - m.mx)) AS b, m.mx, m.my
  FROM m JOIN t ON t.scrape_job = m.scrape_job AND t.instance = m.instance AND t.name = m.name AND t.level = m.level
  WHERE m.n >= 3 AND m.nx >= 2
  GROUP BY m.scrape_job, m.instance, m.name, m.level, m.n, m.mx, m.my
)
SELECT scrape_job, instance, name, level, n AS n_runs, b AS slope_per_day, my + b * (30 - mx) AS forecast_bytes FROM f
