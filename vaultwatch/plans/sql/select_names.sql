-- Summary-bytes samples of three chosen job names.
SELECT * FROM scrape_history
WHERE metric = 'backup_summary_job_bytes_total'
  AND name IN ('web-0000000-fs', 'log-0000007-sys', 'DNS-0000021-PGSQL')
