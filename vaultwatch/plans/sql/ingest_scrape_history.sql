-- Distinct stored samples with their UTC day.
SELECT DISTINCT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM scrape_history
