-- The state of every run at noon is its newest change by then, or else its export row.
WITH c AS (SELECT DISTINCT * FROM job_changes),
newest AS (
  SELECT * FROM c WHERE updated_at <= TIMESTAMPTZ '2026-03-30 12:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY updated_at DESC, change_id DESC) = 1
),
m AS (
  SELECT job_id, scrape_job, instance, name, type, level, status, start_time, end_time FROM newest WHERE op <> 'D'
  UNION ALL
  SELECT DISTINCT job_id, scrape_job, instance, name, type, level, status, start_time, end_time FROM jobs j
  WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.job_id = j.job_id)
    AND coalesce((SELECT arg_min(op, (updated_at, change_id)) FROM c WHERE c.job_id = j.job_id), 'U') <> 'I'
),
o AS (
  SELECT r.*, epoch_us(TIMESTAMP '2026-03-30 12:00:00') - epoch_us(r.start_time) AS elapsed,
    (SELECT max(epoch_us(d.end_time) - epoch_us(d.start_time)) FROM m d
     WHERE d.status IN ('T', 'W') AND d.end_time >= d.start_time AND d.end_time <= TIMESTAMP '2026-03-30 12:00:00'
       AND d.scrape_job IS NOT DISTINCT FROM r.scrape_job AND d.instance IS NOT DISTINCT FROM r.instance AND d.name IS NOT DISTINCT FROM r.name
       AND d.type IS NOT DISTINCT FROM r.type AND d.level IS NOT DISTINCT FROM r.level) AS longest
  FROM m r WHERE r.status = 'R' AND r.start_time <= TIMESTAMP '2026-03-30 12:00:00'
)
SELECT job_id, scrape_job, instance, name, type, level, start_time, elapsed / 1e6, longest / 1e6, elapsed > longest FROM o
