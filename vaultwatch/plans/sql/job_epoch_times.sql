-- Every run's times as epoch seconds, rounded half to even, unknown as 0.
SELECT DISTINCT job_id,
       coalesce(CAST(round_even(epoch_us(sched_time) / 1e6, 0) AS BIGINT), 0) AS sched_epoch,
       coalesce(CAST(round_even(epoch_us(start_time) / 1e6, 0) AS BIGINT), 0) AS start_epoch,
       coalesce(CAST(round_even(epoch_us(end_time) / 1e6, 0) AS BIGINT), 0) AS end_epoch
FROM jobs
