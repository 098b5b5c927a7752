-- uses: working_sets
SELECT visit.userid, id AS session_id, starttime, endtime, workout_time_s, rest_time_s,
       workout_time_s / 60 AS workout_minutes, total_exercise,
       coalesce(sum(volume)::DOUBLE, 0) AS computed_volume, count(set_id) AS total_sets,
       coalesce(sum(reps), 0)::BIGINT AS total_reps,
       if(workout_time_s > 0, rest_time_s / workout_time_s, NULL) AS rest_to_work_ratio
FROM workout_sessions AS visit
LEFT JOIN working_sets ON working_sets.userid = visit.userid AND session_id = id
GROUP BY ALL
