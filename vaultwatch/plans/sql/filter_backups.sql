-- Backup runs, copies of a run once.
SELECT DISTINCT * FROM jobs WHERE type = 'B'
