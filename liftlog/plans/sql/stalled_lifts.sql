-- uses: daily_bests
WITH peaks AS (
    SELECT userid, eid, first(workout_date ORDER BY best_1rm DESC, workout_date) AS best_date
    FROM daily_bests GROUP BY ALL
)
SELECT userid, eid, max(best_1rm) AS best_1rm, best_date, max(workout_date) AS last_date,
       last(best_1rm ORDER BY workout_date) AS last_1rm,
       count(*) FILTER (workout_date > best_date) AS days_trained_since,
       days_trained_since >= 6 AND max(best_1rm) > 0 AS stalled
FROM daily_bests JOIN peaks USING (userid, eid)
GROUP BY userid, eid, best_date
