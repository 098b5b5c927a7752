WITH times AS (
    SELECT DISTINCT logs.userid, id, eid, epoch_us(set_time) AS micros
    FROM exercise_sets AS sets
    JOIN exercise_logs AS logs ON logs.userid = sets.userid AND id = exercise_log_id
    WHERE source = 'set_log' AND set_time IS NOT NULL AND eid IS NOT NULL
), rests AS (
    SELECT *, (micros - lag(micros) OVER (PARTITION BY userid, id ORDER BY micros)) / 1e6 AS seconds
    FROM times
)
SELECT userid, eid, count(*) AS n_intervals, avg(seconds) AS mean_s, median(seconds) AS median_s,
       max(seconds) AS longest_s
FROM rests
WHERE seconds IS NOT NULL
GROUP BY ALL
