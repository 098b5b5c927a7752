-- uses: epley_reconciliation
WITH working_bests AS (
    SELECT userid, exercise_log_id,
           max(weight_lbs::DECIMAL(38, 6) * (reps::BIGINT + 30)) AS working_effort
    FROM exercise_sets WHERE set_type != 'warm-up' GROUP BY ALL
)
SELECT userid,
       CASE WHEN computed_1rm IS NULL THEN 'no_usable_set'
            WHEN abs(computed_1rm * 0.45359237 - est_1rm_reported) <= 1 THEN 'kilograms'
            WHEN abs(working_effort - est_1rm_reported::DECIMAL(38, 6) * 30) <= 30
                THEN 'heavy_warm_up'
            ELSE 'unexplained' END AS cause,
       count(*) AS n_logs, min(workout_date) AS first_date, max(workout_date) AS last_date
FROM epley_reconciliation
JOIN (SELECT userid, id AS exercise_log_id, workout_date FROM exercise_logs)
    USING (userid, exercise_log_id)
LEFT JOIN working_bests USING (userid, exercise_log_id)
WHERE NOT within_tolerance
GROUP BY ALL
