-- Newest start per job level over runs of every type.
SELECT scrape_job, instance, name, level, max(start_time) AS max_start_time
FROM jobs
GROUP BY scrape_job, instance, name, level
HAVING max(start_time) IS NOT NULL
