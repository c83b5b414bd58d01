-- Samples of the three hours ending 2026-03-30 12:00 UTC, both ends included.
SELECT * FROM scrape_history
WHERE epoch_us(ts) BETWEEN epoch_us(TIMESTAMPTZ '2026-03-30 09:00:00+00') AND epoch_us(TIMESTAMPTZ '2026-03-30 12:00:00+00')
