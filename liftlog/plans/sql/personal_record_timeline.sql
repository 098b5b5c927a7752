-- uses: daily_bests
SELECT userid, eid, workout_date, row_number() OVER by_day AS record_no, best_1rm,
       lag(best_1rm) OVER by_day AS previous_best,
       (workout_date - lag(workout_date) OVER by_day)::INTEGER AS days_since_previous
FROM daily_bests AS this
WHERE NOT EXISTS (
    FROM daily_bests AS earlier
    WHERE earlier.userid = this.userid AND earlier.eid = this.eid
      AND earlier.workout_date < this.workout_date AND earlier.best_1rm >= this.best_1rm)
WINDOW by_day AS (PARTITION BY userid, eid ORDER BY workout_date)
