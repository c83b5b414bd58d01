-- Status counts over brute-force replayed latest-bytes samples.
WITH runs AS (SELECT DISTINCT * FROM jobs),
ticks AS (SELECT TIMESTAMP '2026-03-30 10:55:00' + to_seconds(30 * i) AS u FROM range(131) AS r(i)),
newest AS (
  SELECT t.u, r.scrape_job, r.instance, r.name, r.level, max(r.start_time) AS ms
  FROM ticks t JOIN runs r ON r.start_time <= t.u GROUP BY ALL
),
samples AS (
  SELECT DISTINCT n.u, r.scrape_job, r.instance, r.name, r.level, r.status
  FROM newest n JOIN runs r
    ON r.scrape_job = n.scrape_job AND r.instance = n.instance AND r.name = n.name
   AND r.level = n.level AND r.start_time = n.ms
  WHERE r.type = 'B'
),
evals AS (SELECT TIMESTAMP '2026-03-30 11:00:00' + to_seconds(30 * i) AS t FROM range(121) AS r(i)),
live AS (
  SELECT e.t, s.scrape_job, s.instance, s.name, s.level, s.status
  FROM evals e JOIN samples s ON s.u > e.t - INTERVAL 300 SECOND AND s.u <= e.t
  GROUP BY ALL HAVING count(DISTINCT s.u) >= 2
),
classed AS (
  SELECT t, CASE
      WHEN status IN ('A', 'T', 'W') THEN 'completed'
      WHEN status IN ('D', 'F', 'L', 'M', 'S', 'a', 'c', 'd', 'i', 'j', 'l', 'm', 'p', 'q', 's', 't') THEN 'waiting'
      WHEN status = 'C' THEN 'created'
      WHEN status IN ('B', 'E', 'I', 'e', 'f') THEN 'failed'
      WHEN status = 'R' THEN 'running'
    END AS status_class
  FROM live
)
SELECT make_timestamptz(epoch_us(t)) AS eval_ts, status_class, count(*) AS series_count
FROM classed WHERE status_class IS NOT NULL GROUP BY ALL
