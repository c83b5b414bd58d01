-- Summary-bytes samples of prod / bexp-0000.corp.example:9625, as stored.
SELECT * FROM scrape_history
WHERE metric = 'backup_summary_job_bytes_total'
  AND scrape_job = 'prod' AND instance = 'bexp-0000.corp.example:9625'
