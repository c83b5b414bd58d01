-- One row per run with its schedule day.
SELECT DISTINCT *, CAST(sched_time AS DATE) AS sched_day FROM jobs
