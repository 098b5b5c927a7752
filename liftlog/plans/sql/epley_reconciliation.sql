WITH efforts AS (
    SELECT logs.userid, exercise_log_id, count(*) AS n_sets, est_1rm_reported,
           max(weight_lbs::DECIMAL(38, 6) * (reps::BIGINT + 30)) AS effort
    FROM exercise_sets AS sets
    JOIN exercise_logs AS logs ON logs.userid = sets.userid AND id = exercise_log_id
    WHERE est_1rm_reported IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, effort - est_1rm_reported::DECIMAL(38, 6) * 30 AS thirty_gaps FROM efforts
)
SELECT userid, exercise_log_id, n_sets, est_1rm_reported, effort::DOUBLE / 30 AS computed_1rm,
       round((thirty_gaps::DOUBLE / 30)::DECIMAL(38, 10), 4)::DOUBLE AS gap,
       (thirty_gaps BETWEEN -30 AND 30) IS TRUE AS within_tolerance
FROM gaps
