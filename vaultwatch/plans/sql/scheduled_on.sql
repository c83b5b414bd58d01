-- Runs scheduled on 2026-03-30 (wall clock).
SELECT DISTINCT * FROM jobs WHERE CAST(sched_time AS DATE) = DATE '2026-03-30'
