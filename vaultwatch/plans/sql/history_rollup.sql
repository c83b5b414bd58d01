-- Samples per series and hour; NaN is no number, but can be the last value.
WITH s AS (SELECT DISTINCT * FROM scrape_history)
SELECT metric, scrape_job, instance, name, level, status, date_trunc('hour', ts) AS hour, count(*) AS samples,
  min(value) FILTER (NOT isnan(value)) AS min_value, max(value) FILTER (NOT isnan(value)) AS max_value,
  sum(value) FILTER (NOT isnan(value)) AS sum_value, max(ts) AS last_ts, arg_max(value, ts) AS last_value
FROM s GROUP BY ALL
