-- Latest runs with readable UTC times; unknown as null.
WITH runs AS (SELECT DISTINCT * FROM jobs),
newest AS (
  SELECT scrape_job, instance, name, level, max(start_time) AS ms
  FROM runs WHERE start_time IS NOT NULL GROUP BY ALL
),
latest AS (
  SELECT r.scrape_job, r.instance, r.name, r.level, r.status,
         CAST(round_even(epoch_us(r.sched_time) / 1e6, 0) AS BIGINT) AS s,
         CAST(round_even(epoch_us(r.start_time) / 1e6, 0) AS BIGINT) AS st,
         CAST(round_even(epoch_us(r.end_time) / 1e6, 0) AS BIGINT) AS e
  FROM runs r JOIN newest n
    ON r.scrape_job = n.scrape_job AND r.instance = n.instance
   AND r.name = n.name AND r.level = n.level AND r.start_time = n.ms
  WHERE r.type = 'B'
)
SELECT scrape_job, instance, name, level, status,
  CASE WHEN coalesce(s, 0) = 0 THEN NULL ELSE strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') END AS sched_time,
  CASE WHEN coalesce(st, 0) = 0 THEN NULL ELSE strftime(make_timestamp(st * 1000000), '%Y-%m-%d %H:%M:%S') END AS start_time,
  CASE WHEN coalesce(e, 0) = 0 THEN NULL ELSE strftime(make_timestamp(e * 1000000), '%Y-%m-%d %H:%M:%S') END AS end_time
FROM latest
