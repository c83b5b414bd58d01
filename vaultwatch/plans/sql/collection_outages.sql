-- Successive reads of a target, and the table's bounds around them; failed tries are counted one by one.
WITH up AS (SELECT DISTINCT scrape_job, instance, ts, value FROM scrape_history WHERE metric = 'up'),
reads AS (SELECT DISTINCT scrape_job, instance, ts FROM up WHERE value = 1),
targets AS (SELECT DISTINCT scrape_job, instance FROM scrape_history),
span AS (SELECT min(ts) AS lo, max(ts) AS hi FROM scrape_history),
starts AS (SELECT scrape_job, instance, NULL::TIMESTAMPTZ AS last_read FROM targets UNION ALL SELECT * FROM reads),
gaps AS (
  SELECT s.*, (SELECT min(r.ts) FROM reads r WHERE r.scrape_job = s.scrape_job AND r.instance = s.instance
    AND (s.last_read IS NULL OR r.ts > s.last_read)) AS next_read FROM starts s
)
SELECT scrape_job, instance, last_read, next_read, (epoch_us(coalesce(next_read, hi)) - epoch_us(coalesce(last_read, lo))) / 1e6 AS gap_s,
  (SELECT count(DISTINCT u.ts) FROM up u WHERE u.scrape_job = g.scrape_job AND u.instance = g.instance AND u.value <> 1
    AND (g.last_read IS NULL OR u.ts > g.last_read) AND (g.next_read IS NULL OR u.ts < g.next_read)) AS failed_tries
FROM gaps g, span WHERE epoch_us(coalesce(next_read, hi)) - epoch_us(coalesce(last_read, lo)) > 45000000
