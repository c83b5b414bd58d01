-- Every run of a job with a run scheduled on 2026-03-30.
SELECT DISTINCT j.*
FROM jobs j
WHERE EXISTS (
  SELECT 1 FROM jobs d
  WHERE CAST(d.sched_time AS DATE) = DATE '2026-03-30'
    AND d.scrape_job = j.scrape_job AND d.instance = j.instance AND d.name = j.name
)
