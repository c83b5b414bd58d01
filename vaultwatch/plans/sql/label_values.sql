-- Instances of group prod with summary-bytes samples in the period.
SELECT DISTINCT instance FROM scrape_history
WHERE metric = 'backup_summary_job_bytes_total' AND scrape_job = 'prod' AND instance IS NOT NULL
  AND epoch_us(ts) BETWEEN epoch_us(TIMESTAMPTZ '2026-03-30 09:00:00+00') AND epoch_us(TIMESTAMPTZ '2026-03-30 12:00:00+00')
