-- Cascading variables with positions in code-point order.
WITH period AS (
  SELECT * FROM scrape_history
  WHERE metric = 'backup_summary_job_bytes_total'
    AND epoch_us(ts) BETWEEN epoch_us(TIMESTAMPTZ '2026-03-30 09:00:00+00') AND epoch_us(TIMESTAMPTZ '2026-03-30 12:00:00+00')
),
vals AS (
  SELECT DISTINCT 'job' AS variable, scrape_job AS value FROM period WHERE scrape_job IS NOT NULL
  UNION SELECT DISTINCT 'instance', instance FROM period WHERE scrape_job = 'prod' AND instance IS NOT NULL
  UNION SELECT DISTINCT 'name', name FROM period
   WHERE scrape_job = 'prod' AND instance = 'bexp-0000.corp.example:9625' AND name IS NOT NULL
)
SELECT variable, value,
       CAST((SELECT count(*) FROM vals b WHERE b.variable = a.variable AND b.value < a.value) + 1 AS INTEGER) AS position
FROM vals a
