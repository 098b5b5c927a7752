-- uses: v_consistency_week
-- A run is named by the latest week so far that follows a break.
WITH breaks AS (
    SELECT *, (period - lag(period) OVER (PARTITION BY userid ORDER BY period)) // 7 - 1 AS pause
    FROM v_consistency_week
), named AS (
    SELECT *,
           max(if(pause = 0, NULL, period)) OVER (PARTITION BY userid ORDER BY period) AS first_week
    FROM breaks
)
SELECT userid, first_week, max(period) AS last_week, count(*) AS n_weeks,
       sum(workouts)::BIGINT AS n_sessions, nullif(max(pause), 0) AS break_weeks
FROM named
GROUP BY ALL
