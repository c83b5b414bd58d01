-- A run is in the chain unless a newer full or differential run makes it needless.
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
b AS (SELECT *, status IN ('T', 'W') AND start_time IS NOT NULL AS usable FROM m WHERE type = 'B' AND name IS NOT NULL),
f AS (SELECT * FROM b WHERE usable AND level = 'F'
  QUALIFY row_number() OVER (PARTITION BY scrape_job, instance, name ORDER BY start_time DESC, job_id DESC) = 1),
d AS (SELECT b.* FROM b JOIN f USING (scrape_job, instance, name) WHERE b.usable AND b.level = 'D' AND (b.start_time, b.job_id) > (f.start_time, f.job_id)
  QUALIFY row_number() OVER (PARTITION BY scrape_job, instance, name ORDER BY b.start_time DESC, b.job_id DESC) = 1),
i AS (SELECT b.* FROM b JOIN f USING (scrape_job, instance, name) LEFT JOIN d USING (scrape_job, instance, name)
  WHERE b.usable AND b.level = 'I' AND (b.start_time, b.job_id) > (coalesce(d.start_time, f.start_time), coalesce(d.job_id, f.job_id))),
chain AS (SELECT * FROM f UNION ALL SELECT * FROM d UNION ALL SELECT * FROM i)
SELECT scrape_job, instance, name, CAST(row_number() OVER (PARTITION BY scrape_job, instance, name ORDER BY start_time, job_id) AS INT) AS position,
  job_id, level, pool, start_time, job_bytes, job_files FROM chain
UNION ALL
SELECT DISTINCT scrape_job, instance, name, 0, NULL, NULL, NULL, NULL, NULL, NULL FROM b
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.scrape_job = b.scrape_job AND f.instance = b.instance AND f.name = b.name)
