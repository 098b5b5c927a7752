-- uses: epley_reconciliation
WITH stacked AS (
    SELECT userid, 'settings' AS origin FROM user_settings
    UNION ALL BY NAME SELECT userid, 'sessions' AS origin FROM workout_sessions
    UNION ALL BY NAME SELECT userid, 'logs' AS origin, workout_date FROM exercise_logs
    UNION ALL BY NAME SELECT userid, 'sets' AS origin, weight_lbs, reps FROM exercise_sets
    UNION ALL BY NAME SELECT userid, 'exercises' AS origin FROM exercises
    UNION ALL BY NAME SELECT userid, 'records' AS origin FROM exercise_records
    UNION ALL BY NAME SELECT userid, 'bodyweight' AS origin FROM bodyweight
    UNION ALL BY NAME SELECT userid, 'notes' AS origin FROM workout_notes
    UNION ALL BY NAME SELECT userid, 'custom' AS origin FROM custom_exercises
    UNION ALL BY NAME SELECT userid, 'map' AS origin FROM muscle_map
    UNION ALL BY NAME SELECT userid, within_tolerance FROM epley_reconciliation
)
SELECT userid,
       count(*) FILTER (origin = 'settings') AS n_settings,
       count(*) FILTER (origin = 'sessions') AS n_sessions,
       count(*) FILTER (origin = 'logs') AS n_logs,
       count(*) FILTER (origin = 'sets') AS n_sets,
       count(*) FILTER (origin = 'exercises') AS n_exercises,
       count(*) FILTER (origin = 'records') AS n_records,
       count(*) FILTER (origin = 'bodyweight') AS n_bodyweight,
       count(*) FILTER (origin = 'notes') AS n_notes,
       count(*) FILTER (origin = 'custom') AS n_custom,
       count(*) FILTER (origin = 'map') AS n_map,
       min(workout_date) AS first_date, max(workout_date) AS last_date,
       coalesce(sum(weight_lbs::DECIMAL(38, 6) * reps), 0)::DOUBLE AS total_volume,
       count(within_tolerance) AS epley_checked, count(*) FILTER (within_tolerance) AS epley_within,
       least(n_sessions, n_logs, n_sets) > 0 AND 10 * epley_within >= 9 * epley_checked AS ok
FROM stacked
GROUP BY userid
