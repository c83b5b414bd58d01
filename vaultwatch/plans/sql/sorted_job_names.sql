-- Job names of the target in code-point order.
WITH names AS (
  SELECT DISTINCT name FROM scrape_history
  WHERE metric = 'backup_summary_job_bytes_total' AND scrape_job = 'prod'
    AND instance = 'bexp-0000.corp.example:9625' AND name IS NOT NULL
    AND epoch_us(ts) BETWEEN epoch_us(TIMESTAMPTZ '2026-03-30 09:00:00+00') AND epoch_us(TIMESTAMPTZ '2026-03-30 12:00:00+00')
)
SELECT name, CAST((SELECT count(*) FROM names b WHERE b.name < a.name) + 1 AS INTEGER) AS position FROM names a
