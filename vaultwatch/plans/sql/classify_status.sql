-- Each run's status class.
SELECT DISTINCT job_id, status,
  CASE
    WHEN status IN ('A', 'T', 'W') THEN 'completed'
    WHEN status IN ('D', 'F', 'L', 'M', 'S', 'a', 'c', 'd', 'i', 'j', 'l', 'm', 'p', 'q', 's', 't') THEN 'waiting'
    WHEN status = 'C' THEN 'created'
    WHEN status IN ('B', 'E', 'I', 'e', 'f') THEN 'failed'
    WHEN status = 'R' THEN 'running'
  END AS status_class
FROM jobs
