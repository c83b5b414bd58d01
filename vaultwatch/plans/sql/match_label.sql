-- Latest-bytes samples whose whole status matches B|E|I|e|f.
SELECT * FROM scrape_history
WHERE metric = 'backup_latest_job_bytes_total'
  AND regexp_full_match(coalesce(status, ''), 'B|E|I|e|f')
