-- Every instant at which a run starts or an hour begins, with the runs active then.
WITH r AS (SELECT DISTINCT job_id, scrape_job, instance, start_time s, end_time e FROM jobs WHERE end_time > start_time),
h AS (SELECT r.*, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour FROM r),
t AS (SELECT DISTINCT scrape_job, instance, hour, greatest(s, hour) AS moment FROM h),
n AS (SELECT t.scrape_job, t.instance, t.hour, t.moment, count(*) AS n FROM t JOIN h
  ON h.scrape_job = t.scrape_job AND h.instance = t.instance AND h.hour = t.hour AND h.s <= t.moment AND t.moment < h.e GROUP BY ALL),
p AS (SELECT scrape_job, instance, hour, max(n) AS peak_runs FROM n GROUP BY ALL),
w AS (SELECT scrape_job, instance, hour,
  sum(epoch_us(least(e, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(s, hour))) / 1e6 AS run_seconds FROM h GROUP BY ALL)
SELECT p.scrape_job, p.instance, p.hour, p.peak_runs,
  (SELECT min(moment) FROM n WHERE n.scrape_job = p.scrape_job AND n.instance = p.instance AND n.hour = p.hour AND n.n = p.peak_runs) AS peak_at, run_seconds
FROM p JOIN w USING (scrape_job, instance, hour)
