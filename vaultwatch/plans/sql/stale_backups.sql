-- Newest successful backup per job level by the end of 2026-03-30, its age, and whether it is over 48 hours.
WITH runs AS (SELECT DISTINCT * FROM jobs),
b AS (SELECT * FROM runs WHERE type = 'B' AND sched_time <= TIMESTAMP '2026-03-31 00:00:00'),
ok AS (
  SELECT scrape_job, instance, name, level, max(end_time) AS last_success_end
  FROM b WHERE status IN ('T', 'W') AND end_time <= TIMESTAMP '2026-03-31 00:00:00'
  GROUP BY ALL
),
levels AS (SELECT DISTINCT scrape_job, instance, name, level FROM b)
SELECT l.scrape_job, l.instance, l.name, l.level, o.last_success_end,
       (epoch_us(TIMESTAMP '2026-03-31 00:00:00') - epoch_us(o.last_success_end)) / 3600000000.0 AS age_hours,
       o.last_success_end IS NULL
         OR (epoch_us(TIMESTAMP '2026-03-31 00:00:00') - epoch_us(o.last_success_end)) / 3600000000.0 > 48 AS stale
FROM levels l LEFT JOIN ok o
  ON l.scrape_job = o.scrape_job AND l.instance = o.instance AND l.name = o.name AND l.level = o.level
