-- uses: working_sets
WITH everyone AS (
    SELECT userid FROM user_settings UNION SELECT userid FROM workout_sessions
    UNION SELECT userid FROM exercise_logs UNION SELECT userid FROM bodyweight
), timed AS (
    SELECT userid, count(*) AS n_sessions, sum(workout_time_s) AS seconds
    FROM workout_sessions GROUP BY ALL
), lifted AS (
    SELECT userid, count(*) AS n_sets, sum(reps)::BIGINT AS n_reps, sum(volume)::DOUBLE AS pounds
    FROM working_sets GROUP BY ALL
), weighed AS (
    SELECT userid, first(weight_lbs ORDER BY mydate DESC NULLS FIRST, id DESC) AS latest
    FROM bodyweight WHERE weight_lbs IS NOT NULL GROUP BY ALL
), logged AS (
    SELECT userid, count(DISTINCT eid) AS n_eids FROM exercise_logs GROUP BY ALL
)
SELECT userid, coalesce(n_sessions, 0) AS total_workouts, coalesce(n_sets, 0) AS total_sets,
       coalesce(n_reps, 0) AS total_reps, coalesce(pounds, 0) AS lifetime_volume,
       coalesce(seconds, 0) / 3600 AS total_hours, latest AS current_bodyweight,
       coalesce(n_eids, 0) AS distinct_exercises
FROM everyone
LEFT JOIN timed USING (userid) LEFT JOIN lifted USING (userid)
LEFT JOIN weighed USING (userid) LEFT JOIN logged USING (userid)
