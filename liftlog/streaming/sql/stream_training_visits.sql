WITH pauses AS (
    SELECT *, epoch_us(log_time) - epoch_us(lag(log_time) OVER by_time) AS pause
    FROM exercise_logs WHERE log_time IS NOT NULL
    WINDOW by_time AS (PARTITION BY userid ORDER BY log_time)
), visits AS (
    SELECT *, count(*) FILTER (pause > 3600e6) OVER (PARTITION BY userid ORDER BY log_time) AS visit
    FROM pauses
)
SELECT userid, min(log_time) AS first_time, max(log_time) AS last_time, count(*) AS n_logs,
       count(DISTINCT eid) AS n_exercises, count(*) - count(session_id) AS n_unlinked
FROM visits
GROUP BY userid, visit
