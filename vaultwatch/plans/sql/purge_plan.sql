-- A finished run can go unless some usable run makes it part of its job's chain.
WITH c AS (SELECT DISTINCT * FROM job_changes),
newest AS (
  SELECT * FROM c a
  WHERE NOT EXISTS (
    SELECT 1 FROM c b
    WHERE b.job_id = a.job_id
      AND (b.updated_at > a.updated_at OR (b.updated_at = a.updated_at AND b.change_id > a.change_id))
  )
),
m AS (
  SELECT * FROM newest WHERE op <> 'D'
  UNION ALL BY NAME
  SELECT DISTINCT * FROM jobs j WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.job_id = j.job_id)
),
b AS (SELECT *, coalesce(status IN ('T', 'W'), false) AS usable FROM m WHERE type = 'B' AND name IS NOT NULL AND start_time < TIMESTAMP '2026-03-16')
SELECT job_id, scrape_job, instance, name, level, pool, start_time, job_bytes FROM b r
WHERE status IN ('A', 'B', 'E', 'I', 'T', 'W', 'e', 'f') AND NOT (
  usable AND level IN ('F', 'D', 'I')
  -- No newer run of the levels that replace this one.
  AND NOT EXISTS (SELECT 1 FROM b n WHERE n.usable AND n.scrape_job = r.scrape_job AND n.instance = r.instance AND n.name = r.name
    AND (n.start_time, n.job_id) > (r.start_time, r.job_id) AND (n.level = 'F' OR (n.level = 'D' AND r.level IN ('D', 'I')
      AND EXISTS (SELECT 1 FROM b f WHERE f.usable AND f.level = 'F' AND f.scrape_job = r.scrape_job AND f.instance = r.instance AND f.name = r.name
        AND (f.start_time, f.job_id) < (n.start_time, n.job_id)))))
  -- An older full run to build on.
  AND (level = 'F' OR EXISTS (SELECT 1 FROM b f WHERE f.usable AND f.level = 'F' AND f.scrape_job = r.scrape_job AND f.instance = r.instance
    AND f.name = r.name AND (f.start_time, f.job_id) < (r.start_time, r.job_id))))
