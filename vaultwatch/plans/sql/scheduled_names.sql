-- Jobs with a run scheduled on 2026-03-30.
SELECT DISTINCT scrape_job, instance, name
FROM jobs WHERE CAST(sched_time AS DATE) = DATE '2026-03-30'
